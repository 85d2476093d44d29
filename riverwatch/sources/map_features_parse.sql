-- Properties the status jobs need from each map feature: ids as integers, key presence, counts and geometry.
WITH f AS (
  SELECT pos, feature,
    json_type(feature, '$.properties.series_id') AS s_type,
    json_extract_string(feature, '$.properties.series_id') AS s_text,
    json_type(feature, '$.properties.var_id') AS v_type,
    json_extract_string(feature, '$.properties.var_id') AS v_text,
    json_keys(feature, '$.properties') AS keys,
    json_extract_string(feature, '$.geometry.type') AS geometry_type,
    json_extract(feature, '$.geometry.coordinates') AS coords
  FROM mapa_features
)
SELECT pos,
  CASE WHEN s_type IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(s_text AS BIGINT)
       WHEN s_type = 'VARCHAR' AND regexp_full_match(s_text, '\s*[0-9]+\s*') THEN TRY_CAST(trim(s_text, E' \t\n\r\f\x0B') AS BIGINT)
  END AS series_id,
  CASE WHEN v_type IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(v_text AS BIGINT)
       WHEN v_type = 'VARCHAR' AND regexp_full_match(v_text, '\s*[0-9]+\s*') THEN TRY_CAST(trim(v_text, E' \t\n\r\f\x0B') AS BIGINT)
  END AS var_id,
  coalesce(list_contains(keys, 'series_id'), false) AS has_series_id,
  CAST(len(keys) AS INTEGER) AS n_properties,
  geometry_type,
  CAST(CASE
    WHEN geometry_type IN ('MultiLineString', 'Polygon')
      THEN list_sum(list_transform(CAST(coords AS JSON[]), lambda p: json_array_length(p)))
    WHEN geometry_type IN ('LineString', 'MultiPoint') THEN json_array_length(coords)
    WHEN geometry_type = 'Point' THEN 1
    WHEN geometry_type = 'MultiPolygon'
      THEN list_sum(list_transform(CAST(coords AS JSON[]),
             lambda poly: list_sum(list_transform(CAST(poly AS JSON[]), lambda r: json_array_length(r)))))
  END AS INTEGER) AS n_points
FROM f
