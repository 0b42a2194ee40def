WITH
-- include: migration_views
SELECT l.InvoiceLineId, l.TrackId, l.UnitPrice AS line_price, t.UnitPrice AS track_price
FROM src_line l JOIN src_track t ON l.TrackId = t.TrackId WHERE l.UnitPrice <> t.UnitPrice
