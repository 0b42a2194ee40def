WITH RECURSIVE
e AS (SELECT DISTINCT EmployeeId, ReportsTo FROM music_employee),
chain(start_id, cur, depth, path) AS (
  SELECT EmployeeId, EmployeeId, 0, [EmployeeId] FROM e
  UNION ALL
  SELECT c.start_id, p.EmployeeId, c.depth + 1, list_append(c.path, p.EmployeeId)
  FROM chain c JOIN e x ON x.EmployeeId = c.cur JOIN e p ON p.EmployeeId = x.ReportsTo
  WHERE NOT list_contains(c.path, p.EmployeeId)),
last_step AS (SELECT start_id, arg_max(cur, depth) AS top_id, max(depth) AS depth FROM chain GROUP BY start_id)
SELECT l.start_id AS EmployeeId, l.top_id, CAST(l.depth AS INTEGER) AS depth,
       CASE WHEN x.ReportsTo IS NULL THEN 'root'
            WHEN NOT EXISTS (SELECT 1 FROM e p WHERE p.EmployeeId = x.ReportsTo) THEN 'dangling'
            ELSE 'cycle' END AS ended
FROM last_step l JOIN e x ON x.EmployeeId = l.top_id
