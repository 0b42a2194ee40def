WITH numbered AS (
    SELECT row_number() OVER (ORDER BY InvoiceLineId NULLS FIRST, InvoiceId NULLS FIRST, TrackId NULLS FIRST,
                              UnitPrice NULLS FIRST, Quantity NULLS FIRST) - 1 AS pos,
           count(*) OVER () AS n, *
    FROM music_invoice_line)
SELECT CAST(pos // 800 AS BIGINT) AS page, CAST(pos % 800 + 1 AS INT) AS row_in_page,
       InvoiceLineId, InvoiceId, TrackId, UnitPrice, Quantity
FROM numbered
WHERE pos // 800 > (n - 1) // 800 - 3
