WITH
-- include: migration_views
, refs AS (
  SELECT 'music_invoice_line.InvoiceId' AS column_name, InvoiceId AS value, (SELECT count(*) FROM src_line) AS total
  FROM src_line
  UNION ALL SELECT 'music_invoice_line.TrackId', TrackId, (SELECT count(*) FROM src_line) FROM src_line
  UNION ALL SELECT 'music_invoice.CustomerId', CustomerId, (SELECT count(*) FROM src_invoice) FROM src_invoice
  UNION ALL SELECT 'music_customer.SupportRepId', SupportRepId, (SELECT count(*) FROM src_customer) FROM src_customer
  UNION ALL SELECT 'music_employee.ReportsTo', ReportsTo, (SELECT count(*) FROM src_employee) FROM src_employee
  UNION ALL SELECT 'music_track.AlbumId', AlbumId, (SELECT count(*) FROM src_track) FROM src_track
  UNION ALL SELECT 'music_track.GenreId', GenreId, (SELECT count(*) FROM src_track) FROM src_track
  UNION ALL SELECT 'music_album.ArtistId', ArtistId, (SELECT count(*) FROM src_album) FROM src_album),
counted AS (
  SELECT column_name, value, count(*) AS rows, any_value(total) AS total FROM refs WHERE value IS NOT NULL
  GROUP BY column_name, value),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) AS rank FROM counted)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, rows, rows / total AS share FROM ranked WHERE rank <= 5
