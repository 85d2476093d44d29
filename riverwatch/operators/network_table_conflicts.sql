SELECT r.tabla_id, list(r.id ORDER BY r.id) AS ids,
  (SELECT count(*) FROM estaciones e WHERE e.tabla = r.tabla_id) AS n_stations
FROM redes r GROUP BY r.tabla_id HAVING count(*) > 1
