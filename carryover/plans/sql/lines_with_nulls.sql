WITH
-- include: migration_views
SELECT InvoiceLineId,
       concat_ws(',', CASE WHEN InvoiceId IS NULL THEN 'InvoiceId' END, CASE WHEN TrackId IS NULL THEN 'TrackId' END,
                 CASE WHEN UnitPrice IS NULL THEN 'UnitPrice' END, CASE WHEN Quantity IS NULL THEN 'Quantity' END)
         AS null_columns
FROM src_line WHERE InvoiceId IS NULL OR TrackId IS NULL OR UnitPrice IS NULL OR Quantity IS NULL
