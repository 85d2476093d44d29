WITH p AS (SELECT DISTINCT percentil FROM series_percentiles_ref UNION SELECT 100 UNION SELECT NULL)
SELECT percentil,
  CASE percentil WHEN 100 THEN 'aguas bajas' WHEN 95 THEN 'aguas medias bajas' WHEN 75 THEN 'aguas medias'
    WHEN 25 THEN 'aguas medias altas' WHEN 5 THEN 'aguas altas' END AS condicion,
  CASE WHEN percentil IS NULL THEN '' WHEN percentil = 100 THEN 'aguas bajas' WHEN percentil = 95 THEN 'aguas medias bajas'
    WHEN percentil IN (75, 50) THEN 'aguas medias' WHEN percentil = 25 THEN 'aguas medias altas'
    WHEN percentil = 5 THEN 'aguas altas' ELSE error('unknown percentile band') END AS estado_mapa,
  CASE WHEN percentil IS NULL THEN NULL WHEN percentil <= 5 THEN '≤ 5' WHEN percentil <= 25 THEN '5–25'
    WHEN percentil <= 75 THEN '25–75' WHEN percentil <= 95 THEN '75–95' ELSE '> 95' END AS clase,
  CASE WHEN percentil IS NULL THEN NULL WHEN percentil <= 5 THEN '#6fa8dc' WHEN percentil <= 25 THEN '#cfe2f3'
    WHEN percentil <= 75 THEN '#fff2cc' WHEN percentil <= 95 THEN '#f6b26b' ELSE '#ea9999' END AS color
FROM p
