WITH
-- include: migration_views
, customers AS (
  SELECT CustomerID, CompanyName, ContactName, Address, City, Region, Country FROM trade_customers
  UNION ALL SELECT CustomerID, CompanyName, ContactName, Address, City, Region, Country FROM new_customers),
orders AS (
  SELECT OrderID, ShipCity, ShipRegion, ShipCountry FROM trade_orders
  UNION ALL SELECT OrderID, ShipCity, ShipRegion, ShipCountry FROM new_orders),
suppliers AS (
  SELECT SupplierID, CompanyName FROM trade_suppliers UNION ALL SELECT SupplierID, CompanyName FROM new_suppliers),
vals AS (
  SELECT 'Customers' AS target_table, 'CompanyName' AS column_name, 80 AS width, CustomerID AS row_key,
         CompanyName AS v FROM customers
  UNION ALL SELECT 'Customers', 'ContactName', 60, CustomerID, ContactName FROM customers
  UNION ALL SELECT 'Customers', 'Address', 70, CustomerID, Address FROM customers
  UNION ALL SELECT 'Customers', 'City', 50, CustomerID, City FROM customers
  UNION ALL SELECT 'Customers', 'Region', 40, CustomerID, Region FROM customers
  UNION ALL SELECT 'Customers', 'Country', 40, CustomerID, Country FROM customers
  UNION ALL SELECT 'Orders', 'ShipCity', 40, CAST(OrderID AS VARCHAR), ShipCity FROM orders
  UNION ALL SELECT 'Orders', 'ShipRegion', 40, CAST(OrderID AS VARCHAR), ShipRegion FROM orders
  UNION ALL SELECT 'Orders', 'ShipCountry', 40, CAST(OrderID AS VARCHAR), ShipCountry FROM orders
  UNION ALL SELECT 'Categories', 'CategoryName', 120, CAST(CategoryID AS VARCHAR), CategoryName FROM new_categories
  UNION ALL SELECT 'Suppliers', 'CompanyName', 120, CAST(SupplierID AS VARCHAR), CompanyName FROM suppliers
  UNION ALL SELECT 'Products', 'ProductName', 200, CAST(ProductID AS VARCHAR), ProductName FROM new_products),
units AS (
  SELECT *, length(v) + length(regexp_replace(v, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS u FROM vals)
SELECT target_table, column_name, row_key, CAST(u AS INTEGER) AS utf16_units, CAST(width AS INTEGER) AS width
FROM units WHERE u > width
