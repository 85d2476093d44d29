WITH clean AS (
  SELECT o.id, o.series_id, o.timestart, v.valor
  FROM (SELECT DISTINCT id, series_id, timestart FROM observaciones
        WHERE timestart <= TIMESTAMPTZ '2026-12-01 00:00:00+00') o
  JOIN valores_num v ON v.obs_id = o.id
  WHERE v.valor IS NOT NULL AND NOT isnan(v.valor) AND NOT isinf(v.valor) AND v.valor <> -9999
), hourly AS (
  SELECT series_id, date_trunc('hour', timestart AT TIME ZONE 'UTC') AS hour, avg(CAST(valor AS DOUBLE)) AS mean
  FROM clean GROUP BY 1, 2
), hours AS (
  SELECT a.estacion_id AS unid, a.id AS observed_series_id, b.id AS series_id, b.proc_id, x.mean AS o, y.mean AS s
  FROM series a JOIN series b ON b.estacion_id = a.estacion_id AND b.var_id = 4 AND b.unit_id = 10 AND b.proc_id IN (2, 3)
    JOIN hourly x ON x.series_id = a.id JOIN hourly y ON y.series_id = b.id AND y.hour = x.hour
  WHERE a.var_id = 4 AND a.unit_id = 10 AND a.proc_id = 1
), means AS (
  SELECT *, avg(o) OVER (PARTITION BY observed_series_id, series_id) AS mean FROM hours
)
SELECT unid, observed_series_id, series_id, proc_id, count(*) AS n, avg(s - o) AS bias, sqrt(avg((s - o) ** 2)) AS rmse,
  CASE WHEN max(o) - min(o) > 1e-9 * greatest(abs(max(o)), abs(min(o))) THEN 1 - sum((s - o) ** 2) / sum((o - mean) ** 2) END AS nse
FROM means GROUP BY 1, 2, 3, 4
