SELECT series_id, percentil, valor FROM series_percentiles_ref
UNION ALL
SELECT series_id, 100, CAST('-inf' AS DOUBLE) FROM series_percentiles_ref WHERE percentil = 5
