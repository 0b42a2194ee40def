WITH
-- include: migration_views
SELECT OrderID, CustomerID, EmployeeID, OrderDate, ShipAddress, ShipCity, ShipRegion, ShipPostalCode, ShipCountry
FROM trade_orders
UNION ALL
SELECT OrderID, CustomerID, EmployeeID, OrderDate, ShipAddress, ShipCity, ShipRegion, ShipPostalCode, ShipCountry
FROM new_orders
