WITH s AS (
  SELECT DISTINCT CASE WHEN percentil IS NULL THEN '' WHEN percentil = 100 THEN 'aguas bajas'
    WHEN percentil = 95 THEN 'aguas medias bajas' WHEN percentil IN (75, 50) THEN 'aguas medias'
    WHEN percentil = 25 THEN 'aguas medias altas' WHEN percentil = 5 THEN 'aguas altas' END AS estado_mapa
  FROM (SELECT DISTINCT percentil FROM series_percentiles_ref UNION SELECT 100 UNION SELECT NULL)
)
SELECT estado_mapa, upper(estado_mapa) AS label,
  CASE estado_mapa WHEN 'aguas bajas' THEN '255,51,0' WHEN 'aguas medias bajas' THEN '255,173,9'
    WHEN 'aguas medias' THEN '255,249,139' WHEN 'aguas medias altas' THEN '1,251,255'
    WHEN 'aguas altas' THEN '3,68,233' END AS color,
  estado_mapa <> '' AS visible
FROM s
