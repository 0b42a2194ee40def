WITH
-- include: migration_views
SELECT InvoiceLineId,
       CASE WHEN InvoiceId IS NULL OR TrackId IS NULL OR UnitPrice IS NULL OR Quantity IS NULL THEN 'null_field'
            WHEN OrderID IS NULL AND ProductID IS NULL THEN 'no_order_no_product'
            WHEN OrderID IS NULL THEN 'no_order' ELSE 'no_product' END AS reason
FROM line_keys
WHERE OrderID IS NULL OR ProductID IS NULL OR InvoiceId IS NULL OR TrackId IS NULL OR UnitPrice IS NULL
   OR Quantity IS NULL
