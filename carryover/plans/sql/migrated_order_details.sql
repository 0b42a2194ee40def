WITH
-- include: migration_views
SELECT OrderID, ProductID, UnitPrice, Quantity, Discount FROM new_order_details
