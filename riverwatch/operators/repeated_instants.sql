WITH o AS (SELECT DISTINCT id, series_id, timestart FROM observaciones)
SELECT o.series_id, o.timestart, count(*) AS n_ids,
  count(DISTINCT CASE WHEN v.valor IS NOT NULL AND NOT isnan(v.valor) THEN v.valor END) AS n_values,
  count(DISTINCT CASE WHEN v.valor IS NOT NULL AND NOT isnan(v.valor) THEN v.valor END) > 1 AS values_differ,
  list(o.id ORDER BY o.id) AS ids
FROM o LEFT JOIN valores_num v ON v.obs_id = o.id
GROUP BY o.series_id, o.timestart
HAVING count(*) > 1
