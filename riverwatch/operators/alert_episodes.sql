WITH clean AS (
  SELECT o.id, o.series_id, o.timestart, v.valor
  FROM (SELECT DISTINCT id, series_id, timestart FROM observaciones
        WHERE timestart <= TIMESTAMPTZ '2026-12-01 00:00:00+00') o
  JOIN valores_num v ON v.obs_id = o.id
  WHERE v.valor IS NOT NULL AND NOT isnan(v.valor) AND NOT isinf(v.valor) AND v.valor <> -9999
),
a AS (SELECT unid, max(CASE WHEN estado = 'a' THEN valor END) AS A FROM alturas_alerta GROUP BY unid),
r AS (
  SELECT c.*, l.unid, CAST(c.valor AS DOUBLE) >= a.A AS above
  FROM clean c JOIN (SELECT id AS series_id, estacion_id AS unid FROM series WHERE var_id = 2 AND proc_id = 1 AND unit_id = 11) l ON l.series_id = c.series_id JOIN a ON a.unid = l.unid WHERE a.A IS NOT NULL
), g AS (
  SELECT *, sum(CASE WHEN above THEN 0 ELSE 1 END) OVER (PARTITION BY series_id ORDER BY timestart, id) AS grp FROM r
)
SELECT series_id, any_value(unid) AS unid, min(timestart) AS start_time, max(timestart) AS end_time, count(*) AS n,
  max(valor) AS peak
FROM g WHERE above GROUP BY series_id, grp
