SELECT unid, 'out_id' AS fk, out_id AS value FROM tramos
  WHERE out_id IS NOT NULL AND out_id NOT IN (SELECT unid FROM estaciones)
UNION ALL
SELECT unid, 'in_id', in_id FROM tramos WHERE in_id IS NOT NULL AND in_id NOT IN (SELECT unid FROM estaciones)
UNION ALL
SELECT unid, 'area_id', area_id FROM tramos WHERE area_id IS NOT NULL AND area_id NOT IN (SELECT unid FROM areas_pluvio)
