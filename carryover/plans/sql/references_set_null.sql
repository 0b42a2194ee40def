WITH
-- include: migration_views
SELECT 'Employees' AS target_table, EmployeeID AS new_key, 'ReportsTo' AS column_name, src_ref AS source_value
FROM new_employees WHERE src_ref IS NOT NULL AND ReportsTo IS NULL
UNION ALL
SELECT 'Orders', OrderID, 'EmployeeID', src_rep FROM new_orders WHERE src_rep IS NOT NULL AND EmployeeID IS NULL
UNION ALL
SELECT 'Products', ProductID, 'SupplierID', src_artist FROM new_products WHERE src_artist IS NOT NULL AND SupplierID IS NULL
UNION ALL
SELECT 'Products', ProductID, 'CategoryID', src_genre FROM new_products WHERE src_genre IS NOT NULL AND CategoryID IS NULL
