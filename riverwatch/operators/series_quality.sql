WITH raw AS (SELECT series_id, count(*) AS n_rows FROM observaciones GROUP BY series_id),
o AS (SELECT DISTINCT id, series_id, timestart, timeend FROM observaciones),
shared AS (SELECT series_id, timestart FROM o GROUP BY series_id, timestart HAVING count(*) > 1),
j AS (
  SELECT o.*, v.obs_id IS NOT NULL AS has_value, v.valor,
    (o.series_id, o.timestart) IN (SELECT (series_id, timestart) FROM shared) AS is_shared
  FROM o LEFT JOIN valores_num v ON v.obs_id = o.id
)
SELECT j.series_id, any_value(raw.n_rows) AS n_rows, count(*) AS n_ids,
  count(*) FILTER (WHERE NOT has_value) AS n_no_value,
  count(*) FILTER (WHERE has_value AND valor IS NULL) AS n_null,
  count(*) FILTER (WHERE isnan(valor)) AS n_nan,
  count(*) FILTER (WHERE isinf(valor)) AS n_infinite,
  count(*) FILTER (WHERE valor = -9999) AS n_placeholder,
  count(*) FILTER (WHERE timeend < timestart) AS n_bad_interval,
  count(*) FILTER (WHERE timeend IS NULL) AS n_null_end,
  count(*) FILTER (WHERE timestart > TIMESTAMPTZ '2026-12-01 00:00:00+00') AS n_future,
  count(*) FILTER (WHERE is_shared) AS n_shared_instant
FROM j JOIN raw ON raw.series_id = j.series_id
GROUP BY j.series_id
