WITH
-- include: migration_views
SELECT 'music_invoice' AS source_table, InvoiceId AS source_key, 'no_customer' AS reason
FROM src_invoice i WHERE NOT EXISTS (SELECT 1 FROM src_customer c WHERE c.CustomerId = i.CustomerId)
UNION ALL
SELECT 'music_track', TrackId, CASE WHEN AlbumId IS NULL THEN 'no_album' ELSE 'unknown_album' END
FROM src_track t WHERE NOT EXISTS (SELECT 1 FROM src_album a WHERE a.AlbumId = t.AlbumId)
UNION ALL
SELECT 'music_invoice_line', InvoiceLineId,
       CASE WHEN OrderID IS NULL AND ProductID IS NULL THEN 'no_order_no_product'
            WHEN OrderID IS NULL THEN 'no_order' ELSE 'no_product' END
FROM line_keys WHERE OrderID IS NULL OR ProductID IS NULL
