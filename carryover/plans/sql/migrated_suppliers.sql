WITH
-- include: migration_views
SELECT SupplierID, CompanyName, ContactName, City, Country, Phone FROM trade_suppliers
UNION ALL
SELECT SupplierID, CompanyName, ContactName, City, Country, Phone FROM new_suppliers
