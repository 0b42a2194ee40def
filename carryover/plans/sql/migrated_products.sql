WITH
-- include: migration_views
SELECT ProductID, ProductName, SupplierID, CategoryID, UnitPrice FROM new_products
