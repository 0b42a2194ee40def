WITH RECURSIVE
e AS (SELECT DISTINCT EmployeeId, ReportsTo FROM music_employee),
edges AS (SELECT c.EmployeeId AS id, p.EmployeeId AS parent FROM e c JOIN e p ON c.ReportsTo = p.EmployeeId),
walk(start_id, cur, steps) AS (
  SELECT id, parent, 1 FROM edges
  UNION ALL
  SELECT w.start_id, x.parent, w.steps + 1 FROM walk w JOIN edges x ON w.cur = x.id
  WHERE w.cur <> w.start_id AND w.steps < (SELECT count(*) FROM e)),
reached AS (SELECT cur AS id, count(DISTINCT start_id) AS all_reports FROM walk WHERE start_id <> cur GROUP BY cur),
direct AS (SELECT parent AS id, count(*) AS direct_reports FROM edges GROUP BY parent)
SELECT d.id AS EmployeeId, d.direct_reports, coalesce(r.all_reports, 0) AS all_reports
FROM direct d LEFT JOIN reached r ON d.id = r.id
