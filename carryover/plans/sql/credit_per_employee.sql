WITH
-- include: migration_views
, per_employee AS (
  SELECT o.EmployeeID, count(*) AS orders, count(DISTINCT o.CustomerID) AS customers, sum(t.amount) AS amount
  FROM new_orders o LEFT JOIN order_line_totals t ON o.OrderID = t.OrderID GROUP BY o.EmployeeID)
SELECT coalesce(e.EmployeeID, x.EmployeeID) AS EmployeeID, CAST(coalesce(x.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(x.customers, 0) AS BIGINT) AS customers, CAST(coalesce(x.amount, 0) AS DECIMAL(38,4)) AS amount
FROM new_employees e FULL JOIN per_employee x ON e.EmployeeID = x.EmployeeID
