WITH
-- include: migration_views
, rel AS (
  SELECT 'music_employee.ReportsTo' AS relation, c.ReportsTo AS ref,
         EXISTS (SELECT 1 FROM src_employee p WHERE p.EmployeeId = c.ReportsTo) AS found FROM src_employee c
  UNION ALL
  SELECT 'music_customer.SupportRepId', c.SupportRepId,
         EXISTS (SELECT 1 FROM src_employee p WHERE p.EmployeeId = c.SupportRepId) FROM src_customer c
  UNION ALL
  SELECT 'music_invoice.CustomerId', c.CustomerId,
         EXISTS (SELECT 1 FROM src_customer p WHERE p.CustomerId = c.CustomerId) FROM src_invoice c
  UNION ALL
  SELECT 'music_invoice_line.InvoiceId', c.InvoiceId,
         EXISTS (SELECT 1 FROM src_invoice p WHERE p.InvoiceId = c.InvoiceId) FROM src_line c
  UNION ALL
  SELECT 'music_invoice_line.TrackId', c.TrackId,
         EXISTS (SELECT 1 FROM src_track p WHERE p.TrackId = c.TrackId) FROM src_line c
  UNION ALL
  SELECT 'music_track.AlbumId', c.AlbumId,
         EXISTS (SELECT 1 FROM src_album p WHERE p.AlbumId = c.AlbumId) FROM src_track c
  UNION ALL
  SELECT 'music_track.GenreId', c.GenreId,
         EXISTS (SELECT 1 FROM src_genre p WHERE p.GenreId = c.GenreId) FROM src_track c
  UNION ALL
  SELECT 'music_album.ArtistId', c.ArtistId,
         EXISTS (SELECT 1 FROM src_artist p WHERE p.ArtistId = c.ArtistId) FROM src_album c)
SELECT relation, count(*) AS child_rows, count(*) FILTER (WHERE ref IS NULL) AS null_refs,
       count(*) FILTER (WHERE ref IS NOT NULL AND NOT found) AS dangling_refs,
       count(*) FILTER (WHERE ref IS NOT NULL AND found) AS matched_refs
FROM rel GROUP BY relation
