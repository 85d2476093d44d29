WITH clean AS (
  SELECT o.id, o.series_id, o.timestart, v.valor
  FROM (SELECT DISTINCT id, series_id, timestart FROM observaciones
        WHERE timestart <= TIMESTAMPTZ '2026-12-01 00:00:00+00') o
  JOIN valores_num v ON v.obs_id = o.id
  WHERE v.valor IS NOT NULL AND NOT isnan(v.valor) AND NOT isinf(v.valor) AND v.valor <> -9999
),
pct AS (
  SELECT series_id, percentil, valor FROM series_percentiles_ref
  UNION ALL SELECT series_id, 100, CAST('-inf' AS DOUBLE) FROM series_percentiles_ref WHERE percentil = 5
), last AS (
  SELECT series_id, CAST(timestart AT TIME ZONE 'UTC' AS DATE) AS day, valor FROM clean
  WHERE series_id IN (SELECT series_id FROM series_percentiles_ref)
  QUALIFY row_number() OVER (PARTITION BY series_id, CAST(timestart AT TIME ZONE 'UTC' AS DATE) ORDER BY timestart DESC, id DESC) = 1
), m AS (
  SELECT l.series_id, l.day, l.valor, p.percentil
  FROM last l LEFT JOIN pct p ON p.series_id = l.series_id AND CAST(l.valor AS DOUBLE) >= p.valor
  QUALIFY row_number() OVER (PARTITION BY l.series_id, l.day ORDER BY p.valor DESC NULLS LAST, p.percentil) = 1
)
SELECT series_id, day, valor, percentil,
  CASE percentil WHEN 100 THEN 'aguas bajas' WHEN 95 THEN 'aguas medias bajas' WHEN 75 THEN 'aguas medias'
    WHEN 25 THEN 'aguas medias altas' WHEN 5 THEN 'aguas altas' END AS condicion
FROM m
