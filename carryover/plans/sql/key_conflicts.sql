SELECT 'music_genre' AS table_name, GenreId AS key_value, count(*) AS distinct_rows
FROM (SELECT DISTINCT * FROM music_genre) GROUP BY GenreId HAVING count(*) > 1 OR GenreId IS NULL
UNION ALL
SELECT 'music_artist', ArtistId, count(*) FROM (SELECT DISTINCT * FROM music_artist)
GROUP BY ArtistId HAVING count(*) > 1 OR ArtistId IS NULL
UNION ALL
SELECT 'music_album', AlbumId, count(*) FROM (SELECT DISTINCT * FROM music_album)
GROUP BY AlbumId HAVING count(*) > 1 OR AlbumId IS NULL
UNION ALL
SELECT 'music_track', TrackId, count(*) FROM (SELECT DISTINCT * FROM music_track)
GROUP BY TrackId HAVING count(*) > 1 OR TrackId IS NULL
UNION ALL
SELECT 'music_employee', EmployeeId, count(*) FROM (SELECT DISTINCT * FROM music_employee)
GROUP BY EmployeeId HAVING count(*) > 1 OR EmployeeId IS NULL
UNION ALL
SELECT 'music_customer', CustomerId, count(*) FROM (SELECT DISTINCT * FROM music_customer)
GROUP BY CustomerId HAVING count(*) > 1 OR CustomerId IS NULL
UNION ALL
SELECT 'music_invoice', InvoiceId, count(*) FROM (SELECT DISTINCT * FROM music_invoice)
GROUP BY InvoiceId HAVING count(*) > 1 OR InvoiceId IS NULL
UNION ALL
SELECT 'music_invoice_line', InvoiceLineId, count(*) FROM (SELECT DISTINCT * FROM music_invoice_line)
GROUP BY InvoiceLineId HAVING count(*) > 1 OR InvoiceLineId IS NULL
