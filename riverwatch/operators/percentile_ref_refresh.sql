-- Threshold table after the merge: recomputed series replaced whole, every other series kept as it was.
WITH hist AS (
  SELECT o.series_id, o.id, CAST(v.valor AS DOUBLE) AS valor
  FROM (SELECT DISTINCT id, series_id, timestart FROM observaciones
        WHERE timestart < TIMESTAMPTZ '2026-11-24 00:00:00+00') o
  JOIN valores_num v ON v.obs_id = o.id
  JOIN series s ON s.id = o.series_id
  WHERE v.valor IS NOT NULL AND NOT isnan(v.valor) AND NOT isinf(v.valor) AND v.valor <> -9999
    AND ((s.var_id = 2 AND s.proc_id = 1 AND s.unit_id = 11) OR (s.var_id = 4 AND s.proc_id IN (1, 2) AND s.unit_id = 10))
), ranked AS (
  SELECT series_id, valor, row_number() OVER (PARTITION BY series_id ORDER BY valor DESC, id) AS rk,
    count(*) OVER (PARTITION BY series_id) AS n
  FROM hist
)
, fresh AS (
SELECT r.series_id, CAST(p.p AS INTEGER) AS percentil, r.valor, r.n
FROM ranked r JOIN (VALUES (5), (25), (50), (75), (95)) p(p)
  ON r.rk = greatest(1, CAST(ceil(p.p * r.n / 100.0) AS BIGINT))
)
SELECT series_id, percentil, valor, 'recomputed' AS source FROM fresh
UNION ALL
SELECT series_id, percentil, CAST(valor AS DOUBLE), 'kept' FROM series_percentiles_ref
WHERE series_id NOT IN (SELECT series_id FROM fresh)
