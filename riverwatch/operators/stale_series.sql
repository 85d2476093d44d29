WITH s AS (
  SELECT id AS series_id, estacion_id, var_id FROM series
  WHERE (var_id = 2 AND proc_id = 1 AND unit_id = 11) OR (var_id = 4 AND proc_id IN (1, 2) AND unit_id = 10)
), last AS (
  SELECT o.series_id, max(o.timestart) AS last_valid
  FROM observaciones o JOIN valores_num v ON v.obs_id = o.id
  WHERE v.valor IS NOT NULL AND NOT isnan(v.valor) AND o.timestart <= TIMESTAMPTZ '2026-12-01 00:00:00+00'
  GROUP BY o.series_id
)
SELECT s.series_id, s.estacion_id, s.var_id, l.last_valid,
  (epoch_us(TIMESTAMPTZ '2026-12-01 00:00:00+00') - epoch_us(l.last_valid)) / 86400000000.0 AS days_since
FROM s LEFT JOIN last l ON l.series_id = s.series_id
WHERE l.last_valid IS NULL OR l.last_valid < TIMESTAMPTZ '2026-11-24 00:00:00+00'
