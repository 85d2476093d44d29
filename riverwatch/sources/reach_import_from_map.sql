-- Reach import rows from the map features: station through the named series, name from TRAMOS, lines as multi-lines.
WITH f AS (
  SELECT pos, feature,
    json_type(feature, '$.properties.series_id') AS sid_type,
    json_extract(feature, '$.properties.series_id') AS sid,
    json_extract_string(feature, '$.properties.TRAMOS') AS tramos,
    json_extract_string(feature, '$.geometry.type') AS geom_type
  FROM mapa_features
), g AS (
  SELECT pos, tramos, geom_type,
    CASE WHEN sid_type IN ('UBIGINT', 'BIGINT') THEN CAST(sid AS BIGINT)
         WHEN sid_type = 'VARCHAR' AND regexp_full_match(trim(CAST(sid ->> '$' AS VARCHAR)), '[0-9]+')
           THEN CAST(trim(CAST(sid ->> '$' AS VARCHAR)) AS BIGINT) END AS series_id,
    CASE WHEN geom_type = 'LineString'
           AND TRY_CAST(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][]) IS NOT NULL
           THEN [TRY_CAST(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][])]
         WHEN geom_type = 'MultiLineString' THEN TRY_CAST(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][][])
    END AS geom
  FROM f
)
SELECT g.pos, s.estacion_id, g.tramos, g.geom_type, g.geom
FROM g LEFT JOIN series s ON s.id = g.series_id
