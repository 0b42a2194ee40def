WITH
-- include: migration_views
, customers AS (
  SELECT CompanyName, ContactName, Address, City, Region, Country FROM trade_customers
  UNION ALL SELECT CompanyName, ContactName, Address, City, Region, Country FROM new_customers),
orders AS (
  SELECT ShipCity, ShipRegion, ShipCountry FROM trade_orders
  UNION ALL SELECT ShipCity, ShipRegion, ShipCountry FROM new_orders),
vals AS (
  SELECT 'Customers' AS target_table, 'CompanyName' AS column_name, 80 AS width, CompanyName AS v FROM customers
  UNION ALL SELECT 'Customers', 'ContactName', 60, ContactName FROM customers
  UNION ALL SELECT 'Customers', 'Address', 70, Address FROM customers
  UNION ALL SELECT 'Customers', 'City', 50, City FROM customers
  UNION ALL SELECT 'Customers', 'Region', 40, Region FROM customers
  UNION ALL SELECT 'Customers', 'Country', 40, Country FROM customers
  UNION ALL SELECT 'Orders', 'ShipCity', 40, ShipCity FROM orders
  UNION ALL SELECT 'Orders', 'ShipRegion', 40, ShipRegion FROM orders
  UNION ALL SELECT 'Orders', 'ShipCountry', 40, ShipCountry FROM orders
  UNION ALL SELECT 'Categories', 'CategoryName', 120, CategoryName FROM new_categories
  UNION ALL SELECT 'Suppliers', 'CompanyName', 120, CompanyName FROM trade_suppliers
  UNION ALL SELECT 'Suppliers', 'CompanyName', 120, CompanyName FROM new_suppliers
  UNION ALL SELECT 'Products', 'ProductName', 200, ProductName FROM new_products),
units AS (
  SELECT target_table, column_name, width, v,
         length(v) + length(regexp_replace(v, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS u
  FROM vals)
SELECT target_table, column_name, CAST(width AS INTEGER) AS width, CAST(max(u) AS INTEGER) AS max_units,
       count(*) FILTER (WHERE u > width) AS overflow_rows, count(*) FILTER (WHERE v IS NULL) AS null_rows
FROM units GROUP BY target_table, column_name, width
