WITH RECURSIVE
e AS (SELECT DISTINCT EmployeeId, ReportsTo FROM music_employee),
edges AS (SELECT c.EmployeeId AS id, p.EmployeeId AS parent FROM e c JOIN e p ON c.ReportsTo = p.EmployeeId),
walk(start_id, cur, steps) AS (
  SELECT id, parent, 1 FROM edges
  UNION ALL
  SELECT w.start_id, x.parent, w.steps + 1 FROM walk w JOIN edges x ON w.cur = x.id
  WHERE w.cur <> w.start_id AND w.steps < (SELECT count(*) FROM e)),
members AS (SELECT start_id AS id, min(steps) AS len FROM walk WHERE cur = start_id GROUP BY start_id)
SELECT m.id AS EmployeeId, min(w.cur) AS cycle_id, CAST(m.len AS INTEGER) AS cycle_length
FROM members m JOIN walk w ON w.start_id = m.id AND w.steps <= m.len
GROUP BY m.id, m.len
