SELECT InvoiceLineId, InvoiceId, TrackId, UnitPrice, Quantity FROM music_invoice_line
