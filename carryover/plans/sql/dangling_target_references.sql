WITH
-- include: migration_views
, employees AS (
  SELECT EmployeeID, ReportsTo FROM trade_employees UNION ALL SELECT EmployeeID, ReportsTo FROM new_employees),
customers AS (SELECT CustomerID FROM trade_customers UNION ALL SELECT CustomerID FROM new_customers),
orders AS (
  SELECT OrderID, CustomerID, EmployeeID FROM trade_orders
  UNION ALL SELECT OrderID, CustomerID, EmployeeID FROM new_orders),
suppliers AS (SELECT SupplierID FROM trade_suppliers UNION ALL SELECT SupplierID FROM new_suppliers)
SELECT 'Employees' AS child_table, CAST(EmployeeID AS VARCHAR) AS child_key, 'ReportsTo' AS ref_column,
       CAST(ReportsTo AS VARCHAR) AS ref_value
FROM employees e WHERE ReportsTo IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.EmployeeID = e.ReportsTo)
UNION ALL
SELECT 'Orders', CAST(OrderID AS VARCHAR), 'CustomerID', CustomerID
FROM orders o WHERE CustomerID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.CustomerID = o.CustomerID)
UNION ALL
SELECT 'Orders', CAST(OrderID AS VARCHAR), 'EmployeeID', CAST(EmployeeID AS VARCHAR)
FROM orders o WHERE EmployeeID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.EmployeeID = o.EmployeeID)
UNION ALL
SELECT 'Products', CAST(ProductID AS VARCHAR), 'SupplierID', CAST(SupplierID AS VARCHAR)
FROM new_products x WHERE SupplierID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM suppliers p WHERE p.SupplierID = x.SupplierID)
UNION ALL
SELECT 'Products', CAST(ProductID AS VARCHAR), 'CategoryID', CAST(CategoryID AS VARCHAR)
FROM new_products x WHERE CategoryID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM new_categories p WHERE p.CategoryID = x.CategoryID)
UNION ALL
SELECT 'Order Details', CAST(OrderID AS VARCHAR) || '/' || CAST(ProductID AS VARCHAR), 'OrderID',
       CAST(OrderID AS VARCHAR)
FROM new_order_details d WHERE NOT EXISTS (SELECT 1 FROM orders p WHERE p.OrderID = d.OrderID)
UNION ALL
SELECT 'Order Details', CAST(OrderID AS VARCHAR) || '/' || CAST(ProductID AS VARCHAR), 'ProductID',
       CAST(ProductID AS VARCHAR)
FROM new_order_details d WHERE NOT EXISTS (SELECT 1 FROM new_products p WHERE p.ProductID = d.ProductID)
