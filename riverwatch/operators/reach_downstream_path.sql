-- Walk every reach down its out_id links, one link at a time, until a reach without a known successor or a repeat.
WITH RECURSIVE nodes AS (
  SELECT DISTINCT unid, out_id FROM tramos WHERE unid IS NOT NULL
), nx AS (
  SELECT n.unid, m.unid AS nxt FROM nodes n LEFT JOIN (SELECT DISTINCT unid FROM nodes) m ON m.unid = n.out_id
), walk(start, cur, hops, path) AS (
  SELECT unid, unid, 0, [unid] FROM nx
  UNION ALL
  SELECT w.start, x.nxt, w.hops + 1, list_append(w.path, x.nxt)
  FROM walk w JOIN nx x ON x.unid = w.cur
  WHERE x.nxt IS NOT NULL AND NOT list_contains(w.path, x.nxt)
), last AS (
  SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY start ORDER BY hops DESC) = 1
)
SELECT l.start AS unid, CASE WHEN x.nxt IS NULL THEN l.cur END AS terminal_unid, CAST(l.hops AS BIGINT) AS hops,
  x.nxt IS NOT NULL AS loop
FROM last l JOIN nx x ON x.unid = l.cur
