WITH
-- include: migration_views
SELECT InvoiceLineId, OrderID, ProductID FROM line_keys WHERE OrderID IS NOT NULL AND ProductID IS NOT NULL
