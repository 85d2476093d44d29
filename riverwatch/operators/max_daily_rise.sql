WITH clean AS (
  SELECT o.id, o.series_id, o.timestart, v.valor
  FROM (SELECT DISTINCT id, series_id, timestart FROM observaciones
        WHERE timestart <= TIMESTAMPTZ '2026-12-01 00:00:00+00') o
  JOIN valores_num v ON v.obs_id = o.id
  WHERE v.valor IS NOT NULL AND NOT isnan(v.valor) AND NOT isinf(v.valor) AND v.valor <> -9999
), lv AS (SELECT c.* FROM clean c WHERE c.series_id IN (SELECT series_id FROM (SELECT id AS series_id, estacion_id AS unid FROM series WHERE var_id = 2 AND proc_id = 1 AND unit_id = 11))),
pairs AS (
  SELECT a.series_id, CAST(b.valor AS DOUBLE) - CAST(a.valor AS DOUBLE) AS rise, a.timestart AS t1, b.timestart AS t2
  FROM lv a JOIN lv b ON a.series_id = b.series_id AND a.timestart < b.timestart
    AND b.timestart <= a.timestart + INTERVAL 24 HOUR
)
SELECT series_id, rise AS max_rise, t1, t2 FROM pairs
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY rise DESC, t2, t1) = 1
