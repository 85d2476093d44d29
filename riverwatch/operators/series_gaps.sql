WITH clean AS (
  SELECT o.id, o.series_id, o.timestart, v.valor
  FROM (SELECT DISTINCT id, series_id, timestart FROM observaciones
        WHERE timestart <= TIMESTAMPTZ '2026-12-01 00:00:00+00') o
  JOIN valores_num v ON v.obs_id = o.id
  WHERE v.valor IS NOT NULL AND NOT isnan(v.valor) AND NOT isinf(v.valor) AND v.valor <> -9999
), inst AS (SELECT DISTINCT series_id, timestart FROM clean),
seq AS (SELECT series_id, lag(timestart) OVER (PARTITION BY series_id ORDER BY timestart) AS gap_start,
               timestart AS gap_end FROM inst)
SELECT series_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS hours
FROM seq WHERE gap_start IS NOT NULL AND gap_end - gap_start > INTERVAL 24 HOUR
