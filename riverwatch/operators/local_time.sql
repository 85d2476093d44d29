WITH last AS (
  SELECT e.unid, e.tabla, o.timestart, s.id AS series_id, s.var_id, v.valor
  FROM redes r
  JOIN estaciones e ON e.tabla = r.tabla_id
  JOIN series s ON s.estacion_id = e.unid
  JOIN observaciones o ON o.series_id = s.id
  JOIN valores_num v ON v.obs_id = o.id
  JOIN tramos t ON t.unid = e.unid
  WHERE ((s.var_id = 2 AND s.proc_id = 1 AND s.unit_id = 11) OR (s.var_id = 4 AND s.proc_id IN (1, 2) AND s.unit_id = 10))
    AND o.timestart >= TIMESTAMPTZ '2026-11-24 00:00:00+00'
    AND o.timeend <= TIMESTAMPTZ '2026-12-01 00:00:00+00'
    AND e.tipo IS NOT NULL
    AND t.nombre IS NOT NULL
)
SELECT unid, series_id, max(timestart) AS date,
  CAST(max(timestart) AT TIME ZONE 'UTC' - INTERVAL 3 HOUR AS TIMESTAMP) AS fecha
FROM last WHERE valor IS NOT NULL AND NOT isnan(valor)
GROUP BY unid, series_id, var_id
