-- Distinct observations passing every check, with their stored value.
WITH o AS (SELECT DISTINCT id, series_id, timestart, timeend FROM observaciones)
SELECT o.id AS obs_id, o.series_id, o.timestart, o.timeend, v.valor
FROM o JOIN valores_num v ON v.obs_id = o.id
WHERE o.series_id IN (SELECT id FROM series)
  AND (o.timeend IS NULL OR o.timeend >= o.timestart)
  AND o.timestart <= TIMESTAMPTZ '2026-12-01 00:00:00+00'
