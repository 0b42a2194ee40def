WITH
-- include: migration_views
, invoice_days AS (SELECT DISTINCT InvoiceId, CAST(InvoiceDate AS DATE) AS day FROM src_invoice)
SELECT d.day, count(DISTINCT l.InvoiceId) AS invoices, count(*) AS lines, sum(l.Quantity) AS quantity,
       CAST(sum(CAST(l.UnitPrice AS DECIMAL(19,4)) * l.Quantity) AS DECIMAL(38,4)) AS amount
FROM src_line l JOIN invoice_days d ON l.InvoiceId = d.InvoiceId
GROUP BY d.day
