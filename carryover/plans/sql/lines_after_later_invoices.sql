WITH
-- include: migration_views
, per_invoice AS (
  SELECT InvoiceId, min(InvoiceLineId) AS first_line FROM src_line WHERE InvoiceId IS NOT NULL GROUP BY InvoiceId),
later AS (
  SELECT InvoiceId, min(first_line) OVER (ORDER BY InvoiceId ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
           AS first_later_line
  FROM per_invoice)
SELECT l.InvoiceLineId, l.InvoiceId, x.first_later_line
FROM src_line l JOIN later x ON l.InvoiceId = x.InvoiceId WHERE l.InvoiceLineId > x.first_later_line
