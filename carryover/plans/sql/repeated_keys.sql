WITH
-- include: migration_views
SELECT 'Customers' AS target_table, CustomerID AS key_text, count(*) AS copies
FROM (SELECT CustomerID FROM trade_customers UNION ALL SELECT CustomerID FROM new_customers)
GROUP BY CustomerID HAVING count(*) > 1
UNION ALL
SELECT 'Order Details', CAST(OrderID AS VARCHAR) || '/' || CAST(ProductID AS VARCHAR), count(*)
FROM new_order_details GROUP BY OrderID, ProductID HAVING count(*) > 1
