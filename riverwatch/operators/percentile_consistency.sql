WITH ids AS (SELECT DISTINCT series_id FROM series_percentiles_ref)
SELECT DISTINCT series_id, 'repeated_percentil' AS issue FROM series_percentiles_ref
  GROUP BY series_id, percentil HAVING count(*) > 1
UNION ALL
SELECT DISTINCT p.series_id, 'not_decreasing' FROM series_percentiles_ref p JOIN series_percentiles_ref q
  ON p.series_id = q.series_id AND p.percentil < q.percentil AND p.valor < q.valor
UNION ALL
SELECT DISTINCT p.series_id, 'tied' FROM series_percentiles_ref p JOIN series_percentiles_ref q
  ON p.series_id = q.series_id AND p.percentil <> q.percentil AND p.valor = q.valor
UNION ALL
SELECT series_id, 'missing_5' FROM ids
  WHERE series_id NOT IN (SELECT series_id FROM series_percentiles_ref WHERE percentil = 5)
UNION ALL
SELECT series_id, 'unknown_series' FROM ids WHERE series_id NOT IN (SELECT id FROM series)
UNION ALL
SELECT i.series_id, 'not_level_or_discharge' FROM ids i JOIN series s ON s.id = i.series_id
  WHERE NOT coalesce((s.var_id = 2 AND s.proc_id = 1 AND s.unit_id = 11)
                      OR (s.var_id = 4 AND s.proc_id IN (1, 2) AND s.unit_id = 10), false)
