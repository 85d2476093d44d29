WITH s AS (
  SELECT s.id AS series_id, s.estacion_id AS unid FROM series s
  WHERE (var_id = 2 AND proc_id = 1 AND unit_id = 11) OR (var_id = 4 AND proc_id IN (1, 2) AND unit_id = 10)
), rep AS (
  SELECT DISTINCT o.series_id FROM observaciones o JOIN valores_num v ON v.obs_id = o.id
  WHERE v.valor IS NOT NULL AND NOT isnan(v.valor)
    AND o.timestart >= TIMESTAMPTZ '2026-11-24 00:00:00+00' AND o.timestart <= TIMESTAMPTZ '2026-12-01 00:00:00+00'
)
SELECT r.id, r.tabla_id, count(DISTINCT e.unid) AS n_stations, count(DISTINCT s.series_id) AS n_series,
  count(DISTINCT CASE WHEN s.series_id IN (SELECT series_id FROM rep) THEN s.series_id END) AS n_reporting_series,
  count(DISTINCT CASE WHEN s.series_id IN (SELECT series_id FROM rep) THEN e.unid END) AS n_reporting_stations,
  CASE WHEN count(DISTINCT s.series_id) = 0 THEN NULL ELSE
    count(DISTINCT CASE WHEN s.series_id IN (SELECT series_id FROM rep) THEN s.series_id END)
      / count(DISTINCT s.series_id) END AS share
FROM redes r LEFT JOIN estaciones e ON e.tabla = r.tabla_id LEFT JOIN s ON s.unid = e.unid
GROUP BY r.id, r.tabla_id
