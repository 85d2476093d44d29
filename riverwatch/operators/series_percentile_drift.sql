-- Stored thresholds (greatest value per key) beside recomputed ones, with the change and a status.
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
), fresh AS (
SELECT r.series_id, CAST(p.p AS INTEGER) AS percentil, r.valor, r.n
FROM ranked r JOIN (VALUES (5), (25), (50), (75), (95)) p(p)
  ON r.rk = greatest(1, CAST(ceil(p.p * r.n / 100.0) AS BIGINT))
), stored AS (
  SELECT series_id, percentil, max(CAST(valor AS DOUBLE)) AS stored FROM series_percentiles_ref GROUP BY 1, 2
)
SELECT coalesce(s.series_id, f.series_id) AS series_id, CAST(coalesce(s.percentil, f.percentil) AS INTEGER) AS percentil,
  s.stored, f.valor AS recomputed, f.n, f.valor - s.stored AS diff,
  CASE WHEN s.stored <> 0 THEN (f.valor - s.stored) / abs(s.stored) END AS rel_diff,
  CASE WHEN f.valor IS NULL THEN 'no_history' WHEN s.stored IS NULL THEN 'new'
       WHEN abs((f.valor - s.stored) / nullif(abs(s.stored), 0)) > 0.1 OR (s.stored = 0 AND f.valor <> 0) THEN 'drifted'
       ELSE 'ok' END AS status
FROM stored s FULL JOIN fresh f ON f.series_id = s.series_id AND f.percentil = s.percentil
