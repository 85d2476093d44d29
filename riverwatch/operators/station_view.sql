SELECT e.unid AS sitecode, r.id AS redid, e.tipo
FROM redes r JOIN estaciones e ON e.tabla = r.tabla_id
