WITH clean AS (
  SELECT o.id, o.series_id, o.timestart, v.valor
  FROM (SELECT DISTINCT id, series_id, timestart FROM observaciones
        WHERE timestart <= TIMESTAMPTZ '2026-12-01 00:00:00+00') o
  JOIN valores_num v ON v.obs_id = o.id
  WHERE v.valor IS NOT NULL AND NOT isnan(v.valor) AND NOT isinf(v.valor) AND v.valor <> -9999
), hourly AS (
  SELECT series_id, date_trunc('hour', timestart AT TIME ZONE 'UTC') AS hour, avg(CAST(valor AS DOUBLE)) AS mean
  FROM clean GROUP BY 1, 2
), points AS (
  SELECT l.estacion_id AS unid, l.id AS level_series_id, d.id AS discharge_series_id, h.mean AS h, q.mean AS q
  FROM series l JOIN series d ON d.estacion_id = l.estacion_id AND d.var_id = 4 AND d.proc_id IN (1, 2) AND d.unit_id = 10
    JOIN hourly h ON h.series_id = l.id JOIN hourly q ON q.series_id = d.id AND q.hour = h.hour
  WHERE l.var_id = 2 AND l.proc_id = 1 AND l.unit_id = 11 AND h.mean > 0 AND q.mean > 0
), fitted AS (
  SELECT unid, level_series_id, discharge_series_id, count(*) AS n, max(h) - min(h) <= 1e-9 * max(h) AS flat_h,
    max(q) - min(q) <= 1e-9 * max(q) AS flat_q, covar_pop(ln(q), ln(h)) AS xy, var_pop(ln(h)) AS xx, var_pop(ln(q)) AS yy,
    avg(ln(h)) AS x, avg(ln(q)) AS y
  FROM points GROUP BY 1, 2, 3 HAVING count(*) >= 3
)
SELECT unid, level_series_id, discharge_series_id, n, CASE WHEN NOT flat_h THEN exp(y - xy / xx * x) END AS a,
  CASE WHEN NOT flat_h THEN xy / xx END AS b, CASE WHEN NOT flat_h AND NOT flat_q THEN xy * xy / (xx * yy) END AS r2
FROM fitted
