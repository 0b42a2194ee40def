WITH
-- include: migration_views
, scanned AS (
  SELECT InvoiceId, InvoiceDate,
         max(InvoiceDate) OVER (ORDER BY InvoiceId RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_earlier_date
  FROM src_invoice)
SELECT InvoiceId, InvoiceDate, latest_earlier_date,
       (epoch_us(latest_earlier_date) - epoch_us(InvoiceDate)) / 86400000000.0 AS days_back
FROM scanned WHERE InvoiceDate < latest_earlier_date
