WITH
-- include: migration_views
SELECT InvoiceLineId, InvoiceId, TrackId, CAST(UnitPrice AS DECIMAL(19,4)) AS UnitPrice, Quantity FROM src_line
