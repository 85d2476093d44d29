WITH clean AS (
  SELECT o.id, o.series_id, o.timestart, v.valor
  FROM (SELECT DISTINCT id, series_id, timestart FROM observaciones
        WHERE timestart <= TIMESTAMPTZ '2026-12-01 00:00:00+00') o
  JOIN valores_num v ON v.obs_id = o.id
  JOIN series s ON s.id = o.series_id AND s.var_id = 2 AND s.proc_id = 1 AND s.unit_id = 11
  WHERE v.valor IS NOT NULL AND NOT isnan(v.valor) AND NOT isinf(v.valor) AND v.valor <> -9999
), near AS (
  SELECT a.id, CAST(b.valor AS DOUBLE) AS valor
  FROM clean a JOIN clean b ON b.series_id = a.series_id AND b.id <> a.id
    AND b.timestart BETWEEN a.timestart - INTERVAL 12 HOURS AND a.timestart + INTERVAL 12 HOURS
), middle AS (
  SELECT id, median(valor) AS m FROM near GROUP BY id HAVING count(*) >= 5
), spread AS (
  SELECT id, m, 3 * 1.4826 * greatest(median(abs(valor - m)), 0.01) AS allowed FROM near JOIN middle USING (id) GROUP BY id, m
)
SELECT id AS obs_id, series_id, timestart, valor, m AS median, allowed
FROM clean JOIN spread USING (id) WHERE abs(CAST(valor AS DOUBLE) - m) > allowed
