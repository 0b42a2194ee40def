SELECT CAST((rn - 1) // 800 AS INTEGER) AS page, CAST((rn - 1) % 800 + 1 AS INTEGER) AS row_in_page,
       InvoiceLineId, InvoiceId, TrackId, UnitPrice, Quantity
FROM (SELECT *, row_number() OVER (ORDER BY InvoiceLineId, InvoiceId, TrackId, UnitPrice, Quantity) AS rn
      FROM music_invoice_line)
WHERE rn <= 2400
