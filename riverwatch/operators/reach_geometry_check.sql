WITH lines AS (
  SELECT 'tramos' AS source, unid AS id, 0 AS part, geom AS line FROM tramos
  UNION ALL
  SELECT 'tramos_import', estacion_id, CAST(u.i - 1 AS INTEGER), geom[u.i]
  FROM tramos_import, unnest(range(1, len(geom) + 1)) u(i) WHERE geom IS NOT NULL
  UNION ALL
  SELECT 'tramos_import', estacion_id, 0, NULL FROM tramos_import WHERE geom IS NULL
)
SELECT source, id, CAST(part AS INTEGER) AS part, CASE WHEN line IS NULL THEN 'null' WHEN len(line) < 2 THEN 'too_few_points' WHEN list_bool_or(list_transform(line, lambda p: p IS NULL OR len(p) <> 2 OR p[1] IS NULL OR p[2] IS NULL OR isnan(p[1]) OR isnan(p[2]) OR isinf(p[1]) OR isinf(p[2]) OR p[1] < -180 OR p[1] > 180 OR p[2] < -90 OR p[2] > 90)) THEN 'bad_point' END AS reason FROM lines
WHERE CASE WHEN line IS NULL THEN 'null' WHEN len(line) < 2 THEN 'too_few_points' WHEN list_bool_or(list_transform(line, lambda p: p IS NULL OR len(p) <> 2 OR p[1] IS NULL OR p[2] IS NULL OR isnan(p[1]) OR isnan(p[2]) OR isinf(p[1]) OR isinf(p[2]) OR p[1] < -180 OR p[1] > 180 OR p[2] < -90 OR p[2] > 90)) THEN 'bad_point' END IS NOT NULL
