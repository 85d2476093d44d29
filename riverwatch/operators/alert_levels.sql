WITH levels AS (
  SELECT unid,
    CAST(max(CASE WHEN estado = 'a' THEN valor END) AS FLOAT) AS nivel_de_alerta,
    CAST(max(CASE WHEN estado = 'e' THEN valor END) AS FLOAT) AS nivel_de_evacuacion,
    CAST(max(CASE WHEN estado = 'b' THEN valor END) AS FLOAT) AS nivel_de_aguas_bajas,
    count(*) AS n_rows
  FROM alturas_alerta GROUP BY unid
)
SELECT unid, nivel_de_alerta, nivel_de_evacuacion, nivel_de_aguas_bajas, n_rows FROM levels
