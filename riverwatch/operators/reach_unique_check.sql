WITH cand AS (
  SELECT unid FROM tramos
  UNION ALL
  SELECT DISTINCT estacion_id FROM tramos_import WHERE geom_type = 'MultiLineString' AND geom IS NOT NULL
)
SELECT unid, count(*) AS n FROM cand GROUP BY unid HAVING count(*) > 1 OR unid IS NULL
