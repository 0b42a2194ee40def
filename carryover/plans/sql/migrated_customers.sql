WITH
-- include: migration_views
SELECT CustomerID, CompanyName, ContactName, Address, City, Region, PostalCode, Country, Phone, Fax FROM trade_customers
UNION ALL
SELECT CustomerID, CompanyName, ContactName, Address, City, Region, PostalCode, Country, Phone, Fax FROM new_customers
