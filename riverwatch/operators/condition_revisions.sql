-- The daily condition twice: from all readings that arrived, and for each day from those that arrived by its end.
WITH clean AS (
  SELECT o.id, o.series_id, o.timestart, v.valor
  FROM (SELECT DISTINCT id, series_id, timestart FROM observaciones
        WHERE timestart <= TIMESTAMPTZ '2026-12-01 00:00:00+00') o
  JOIN valores_num v ON v.obs_id = o.id
  WHERE v.valor IS NOT NULL AND NOT isnan(v.valor) AND NOT isinf(v.valor) AND v.valor <> -9999
), arrived AS (
  SELECT obs_id, min(recibido) AS arrived FROM recepciones GROUP BY 1
), known AS (
  SELECT c.*, CAST(timestart AT TIME ZONE 'UTC' AS DATE) AS day, arrived AT TIME ZONE 'UTC' AS arrived
  FROM clean c JOIN arrived ON obs_id = id WHERE series_id IN (SELECT series_id FROM series_percentiles_ref)
), pct AS (
  SELECT series_id, percentil, valor FROM series_percentiles_ref
  UNION ALL SELECT series_id, 100, CAST('-inf' AS DOUBLE) FROM series_percentiles_ref WHERE percentil = 5
), last AS (
  SELECT 'now' AS state, series_id, day, valor FROM known
  QUALIFY row_number() OVER (PARTITION BY series_id, day ORDER BY timestart DESC, id DESC) = 1
  UNION ALL
  SELECT 'then', series_id, day, valor FROM known WHERE arrived <= day + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY series_id, day ORDER BY timestart DESC, id DESC) = 1
), m AS (
  SELECT l.*, p.percentil,
    CASE p.percentil WHEN 100 THEN 'aguas bajas' WHEN 95 THEN 'aguas medias bajas' WHEN 75 THEN 'aguas medias'
      WHEN 25 THEN 'aguas medias altas' WHEN 5 THEN 'aguas altas' END AS condicion
  FROM last l LEFT JOIN pct p ON p.series_id = l.series_id AND CAST(l.valor AS DOUBLE) >= p.valor
  QUALIFY row_number() OVER (PARTITION BY state, l.series_id, day ORDER BY p.valor DESC NULLS LAST, p.percentil) = 1
)
SELECT n.series_id, n.day, t.valor AS valor_then, t.percentil AS percentil_then, t.condicion AS condicion_then,
  n.valor AS valor_now, n.percentil AS percentil_now, n.condicion AS condicion_now
FROM (FROM m WHERE state = 'now') n LEFT JOIN (FROM m WHERE state = 'then') t ON t.series_id = n.series_id AND t.day = n.day
WHERE t.day IS NULL OR t.percentil IS DISTINCT FROM n.percentil
