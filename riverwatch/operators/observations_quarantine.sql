WITH o AS (SELECT DISTINCT id, series_id, timestart, timeend FROM observaciones),
checked AS (
  SELECT o.id AS obs_id, o.series_id, o.timestart, o.timeend,
    CASE WHEN o.series_id NOT IN (SELECT id FROM series) THEN 'unknown_series'
         WHEN NOT EXISTS (SELECT 1 FROM valores_num v WHERE v.obs_id = o.id) THEN 'no_value'
         WHEN o.timeend < o.timestart THEN 'bad_interval'
         WHEN o.timestart > TIMESTAMPTZ '2026-12-01 00:00:00+00' THEN 'future' END AS reason
  FROM o
)
SELECT * FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT v.obs_id, NULL, NULL, NULL, 'orphan_value' FROM valores_num v
WHERE v.obs_id NOT IN (SELECT id FROM observaciones)
