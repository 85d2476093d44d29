WITH seen AS (
  SELECT r.id AS net, o.id, (SELECT min(recibido) FROM recepciones p WHERE p.obs_id = o.id) AS arrived, o.timestart
  FROM redes r JOIN estaciones e ON e.tabla = r.tabla_id JOIN series s ON s.estacion_id = e.unid
    JOIN (SELECT DISTINCT id, series_id, timestart FROM observaciones) o ON o.series_id = s.id
  WHERE s.var_id = 2 AND s.proc_id = 1 AND s.unit_id = 11 OR s.var_id = 4 AND s.proc_id IN (1, 2) AND s.unit_id = 10
), delays AS (
  SELECT net, (epoch_us(arrived) - epoch_us(timestart)) / 3.6e9 AS hours,
    row_number() OVER (PARTITION BY net ORDER BY arrived - timestart NULLS LAST) AS nr, count(arrived) OVER (PARTITION BY net) AS n
  FROM seen
)
SELECT r.id, r.tabla_id, count(d.net) AS n_obs, count(d.net) - count(d.hours) AS n_unlogged,
  max(hours) FILTER (nr = (50 * n + 99) // 100) AS median_hours, max(hours) FILTER (nr = (95 * n + 99) // 100) AS p95_hours,
  count(*) FILTER (hours > 24) AS n_over_day
FROM redes r LEFT JOIN delays d ON d.net = r.id GROUP BY 1, 2
