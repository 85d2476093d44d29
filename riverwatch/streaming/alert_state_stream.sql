-- Final keyed table of the stream: each station's latest level reading over all its level series, with its alert state.
WITH r AS (
  SELECT DISTINCT o.id, s.estacion_id AS unid, o.timestart, v.valor
  FROM observaciones o JOIN valores_num v ON v.obs_id = o.id JOIN series s ON s.id = o.series_id
  WHERE s.var_id = 2 AND s.proc_id = 1 AND s.unit_id = 11
    AND v.valor IS NOT NULL AND NOT isnan(v.valor)
    AND o.timestart <= TIMESTAMPTZ '2026-12-01 00:00:00+00'
), last AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY unid ORDER BY timestart DESC, id DESC) = 1
), levels AS (
  SELECT unid,
    CAST(max(CASE WHEN estado = 'a' THEN valor END) AS FLOAT) AS nivel_de_alerta,
    CAST(max(CASE WHEN estado = 'e' THEN valor END) AS FLOAT) AS nivel_de_evacuacion,
    CAST(max(CASE WHEN estado = 'b' THEN valor END) AS FLOAT) AS nivel_de_aguas_bajas
  FROM alturas_alerta GROUP BY unid
)
SELECT v.unid, v.timestart AS last_time, v.valor, CASE
    WHEN v.valor >= coalesce(l.nivel_de_evacuacion, CAST('inf' AS FLOAT)) THEN 'e'
    WHEN v.valor >= coalesce(l.nivel_de_alerta, CAST('inf' AS FLOAT)) THEN 'a'
    WHEN v.valor <= coalesce(l.nivel_de_aguas_bajas, CAST('-inf' AS FLOAT)) THEN 'b'
    WHEN l.unid IS NOT NULL THEN 'n'
    ELSE 'x' END AS est
FROM last v LEFT JOIN levels l ON l.unid = v.unid
