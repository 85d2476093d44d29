-- Every pair of neighbouring level series at every lag.
WITH clean AS (
  SELECT o.id, o.series_id, o.timestart, v.valor
  FROM (SELECT DISTINCT id, series_id, timestart FROM observaciones
        WHERE timestart <= TIMESTAMPTZ '2026-12-01 00:00:00+00') o
  JOIN valores_num v ON v.obs_id = o.id
  WHERE v.valor IS NOT NULL AND NOT isnan(v.valor) AND NOT isinf(v.valor) AND v.valor <> -9999
), hourly AS (
  SELECT series_id, date_trunc('hour', timestart AT TIME ZONE 'UTC') AS hour, avg(CAST(valor AS DOUBLE)) AS mean
  FROM clean GROUP BY 1, 2
), level AS (
  SELECT id, estacion_id FROM series WHERE var_id = 2 AND proc_id = 1 AND unit_id = 11
), pairs AS (
  SELECT DISTINCT u.id AS up, d.id AS down FROM tramos t JOIN level u ON u.estacion_id = t.unid JOIN level d ON d.estacion_id = t.out_id
  WHERE t.unid <> t.out_id
), lags AS (
  SELECT up, down, CAST(lag AS INTEGER) AS lag, corr(x.mean, y.mean) AS r, count(*) AS n
  FROM pairs JOIN hourly x ON x.series_id = up CROSS JOIN range(73) l(lag)
    JOIN hourly y ON y.series_id = down AND y.hour = x.hour + to_hours(lag)
  GROUP BY 1, 2, 3
  HAVING count(*) >= 24 AND max(x.mean) - min(x.mean) > 1e-9 * greatest(abs(max(x.mean)), abs(min(x.mean)))
    AND max(y.mean) - min(y.mean) > 1e-9 * greatest(abs(max(y.mean)), abs(min(y.mean)))
), best AS (
  SELECT *, max(r) OVER (PARTITION BY up, down) AS greatest FROM lags
)
SELECT up AS up_series_id, down AS down_series_id, lag AS lag_hours, r, n FROM best WHERE r >= greatest - 1e-9
QUALIFY row_number() OVER (PARTITION BY up, down ORDER BY lag) = 1
