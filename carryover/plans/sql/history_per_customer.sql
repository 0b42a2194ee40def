WITH
-- include: migration_views
, per_customer AS (
  SELECT o.CustomerID, count(*) AS orders, sum(t.lines) AS lines, sum(t.quantity) AS quantity, sum(t.amount) AS amount,
         min(o.OrderDate) AS first_order, max(o.OrderDate) AS last_order
  FROM new_orders o LEFT JOIN order_line_totals t ON o.OrderID = t.OrderID GROUP BY o.CustomerID)
SELECT c.CustomerID, CAST(coalesce(x.orders, 0) AS BIGINT) AS orders, CAST(coalesce(x.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(x.quantity, 0) AS BIGINT) AS quantity, CAST(coalesce(x.amount, 0) AS DECIMAL(38,4)) AS amount,
       x.first_order, x.last_order
FROM new_customers c LEFT JOIN per_customer x ON c.CustomerID = x.CustomerID
