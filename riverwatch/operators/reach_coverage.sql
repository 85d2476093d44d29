SELECT st.estacion_id,
  EXISTS (SELECT 1 FROM tramos t WHERE t.unid = st.estacion_id) AS has_reach,
  EXISTS (SELECT 1 FROM tramos t WHERE t.unid = st.estacion_id AND t.nombre IS NOT NULL) AS named_reach,
  EXISTS (SELECT 1 FROM tramos_import i WHERE i.estacion_id = st.estacion_id) AS has_import
FROM (SELECT DISTINCT estacion_id FROM series
      WHERE (var_id = 2 AND proc_id = 1 AND unit_id = 11) OR (var_id = 4 AND proc_id IN (1, 2) AND unit_id = 10)) st
