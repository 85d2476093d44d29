WITH g AS (
  SELECT unid,
    max(CASE WHEN estado = 'e' THEN valor END) AS e, max(CASE WHEN estado = 'a' THEN valor END) AS a,
    max(CASE WHEN estado = 'b' THEN valor END) AS b,
    bool_or(estado NOT IN ('a', 'e', 'b')) AS unknown, bool_or(valor IS NULL) AS has_null
  FROM alturas_alerta GROUP BY unid
), rep AS (SELECT DISTINCT unid FROM alturas_alerta GROUP BY unid, estado HAVING count(*) > 1),
lvl AS (SELECT DISTINCT estacion_id AS unid FROM series WHERE var_id = 2 AND proc_id = 1 AND unit_id = 11)
SELECT unid, 'e_below_a' AS issue FROM g WHERE e < a
UNION ALL SELECT unid, 'b_not_below_a' FROM g WHERE b >= a
UNION ALL SELECT unid, 'repeated_estado' FROM rep
UNION ALL SELECT unid, 'unknown_estado' FROM g WHERE unknown
UNION ALL SELECT unid, 'null_valor' FROM g WHERE has_null
UNION ALL SELECT unid, 'no_level_series' FROM g WHERE unid NOT IN (SELECT unid FROM lvl)
