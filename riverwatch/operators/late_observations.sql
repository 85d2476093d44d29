WITH o AS (SELECT DISTINCT id, series_id, timestart FROM observaciones),
r AS (
  SELECT id, series_id, timestart,
    max(timestart) OVER (PARTITION BY series_id ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
  FROM o
)
SELECT id, series_id, timestart,
  CAST(floor((epoch_us(ahead) - epoch_us(timestart)) / 1000000) AS BIGINT) AS lag_seconds
FROM r WHERE ahead > timestart
