-- Final keyed table of the stream: latest valid reading per series (greatest instant, then greatest id).
WITH r AS (
  SELECT DISTINCT o.id, o.series_id, o.timestart, v.valor
  FROM observaciones o JOIN valores_num v ON v.obs_id = o.id
  WHERE v.valor IS NOT NULL AND NOT isnan(v.valor)
    AND o.timestart <= TIMESTAMPTZ '2026-12-01 00:00:00+00'
)
SELECT series_id, timestart AS last_time, valor, id AS obs_id FROM r
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY timestart DESC, id DESC) = 1
