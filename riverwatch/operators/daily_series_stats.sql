WITH clean AS (
  SELECT o.id, o.series_id, o.timestart, v.valor
  FROM (SELECT DISTINCT id, series_id, timestart FROM observaciones
        WHERE timestart <= TIMESTAMPTZ '2026-12-01 00:00:00+00') o
  JOIN valores_num v ON v.obs_id = o.id
  WHERE v.valor IS NOT NULL AND NOT isnan(v.valor) AND NOT isinf(v.valor) AND v.valor <> -9999
)
SELECT series_id, CAST(timestart AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n, min(valor) AS min, max(valor) AS max,
  avg(CAST(valor AS DOUBLE)) AS mean, min(timestart) AS first_time, max(timestart) AS last_time
FROM clean GROUP BY 1, 2
