WITH
-- include: migration_views
SELECT 'Employees' AS target_table, (SELECT coalesce(max(EmployeeID), 0) FROM trade_employees) AS highest_existing,
       count(*) AS new_keys, min(new_key) AS first_new, max(new_key) AS last_new FROM employee_map
UNION ALL
SELECT 'Orders', (SELECT coalesce(max(OrderID), 0) FROM trade_orders), count(*), min(new_key), max(new_key) FROM order_map
UNION ALL
SELECT 'Categories', 0, count(*), min(new_key), max(new_key) FROM category_map
UNION ALL
SELECT 'Suppliers', (SELECT coalesce(max(SupplierID), 0) FROM trade_suppliers), count(*), min(new_key), max(new_key)
FROM supplier_map
UNION ALL
SELECT 'Products', 0, count(*), min(new_key), max(new_key) FROM product_map
