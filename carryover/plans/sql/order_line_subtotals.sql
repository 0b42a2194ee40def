WITH
-- include: migration_views
SELECT o.OrderID, CAST(coalesce(t.lines, 0) AS BIGINT) AS lines, CAST(coalesce(t.quantity, 0) AS BIGINT) AS quantity,
       CAST(coalesce(t.amount, 0) AS DECIMAL(38,4)) AS subtotal
FROM new_orders o LEFT JOIN order_line_totals t ON o.OrderID = t.OrderID
