-- The station's current reading after each instant at which readings arrived, and the instants at which its state changed.
WITH levels AS (
  SELECT unid, CAST(max(valor) FILTER (estado = 'a') AS FLOAT) AS a, CAST(max(valor) FILTER (estado = 'e') AS FLOAT) AS e,
    CAST(max(valor) FILTER (estado = 'b') AS FLOAT) AS b FROM alturas_alerta GROUP BY 1
), arrived AS (
  SELECT obs_id, min(recibido) AS recibido FROM recepciones GROUP BY 1
), readings AS (
  SELECT s.estacion_id AS unid, r.recibido, o.timestart, o.id, v.valor
  FROM arrived r JOIN (SELECT DISTINCT id, series_id, timestart FROM observaciones) o ON o.id = r.obs_id
    JOIN valores_num v ON v.obs_id = o.id JOIN series s ON s.id = o.series_id
  WHERE s.var_id = 2 AND s.proc_id = 1 AND s.unit_id = 11 AND v.valor IS NOT NULL AND NOT isnan(v.valor) AND o.timestart <= r.recibido
), current AS (
  SELECT unid, recibido, max({'t': timestart, 'i': id, 'v': valor}) OVER (PARTITION BY unid ORDER BY recibido) AS reading
  FROM readings
), states AS (
  SELECT DISTINCT c.unid, recibido, reading, CASE WHEN reading.v >= coalesce(e, 'inf') THEN 'e' WHEN reading.v >= coalesce(a, 'inf') THEN 'a'
      WHEN reading.v <= coalesce(b, '-inf') THEN 'b'
    WHEN l.unid IS NOT NULL THEN 'n' ELSE 'x' END AS est
  FROM current c LEFT JOIN levels l ON l.unid = c.unid
), steps AS (
  SELECT *, lag(est) OVER (PARTITION BY unid ORDER BY recibido) AS prev_est FROM states
)
SELECT unid, recibido, est, prev_est, reading.t AS timestart, reading.v AS valor FROM steps WHERE est IS DISTINCT FROM prev_est
