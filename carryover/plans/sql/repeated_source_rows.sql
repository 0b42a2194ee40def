SELECT 'music_genre' AS table_name, GenreId AS key_value, count(*) AS copies
FROM music_genre GROUP BY GenreId, Name HAVING count(*) >= 2
UNION ALL
SELECT 'music_artist', ArtistId, count(*) FROM music_artist GROUP BY ArtistId, Name HAVING count(*) >= 2
UNION ALL
SELECT 'music_album', AlbumId, count(*) FROM music_album GROUP BY AlbumId, Title, ArtistId HAVING count(*) >= 2
UNION ALL
SELECT 'music_track', TrackId, count(*) FROM music_track
GROUP BY TrackId, Name, AlbumId, MediaTypeId, GenreId, Composer, Milliseconds, Bytes, UnitPrice HAVING count(*) >= 2
UNION ALL
SELECT 'music_employee', EmployeeId, count(*) FROM music_employee
GROUP BY EmployeeId, LastName, FirstName, Title, ReportsTo, BirthDate, HireDate, Address, City, State, Country,
         PostalCode, Phone, Email
HAVING count(*) >= 2
UNION ALL
SELECT 'music_customer', CustomerId, count(*) FROM music_customer
GROUP BY CustomerId, FirstName, LastName, Company, Address, City, State, Country, PostalCode, Phone, Fax, Email,
         SupportRepId
HAVING count(*) >= 2
UNION ALL
SELECT 'music_invoice', InvoiceId, count(*) FROM music_invoice
GROUP BY InvoiceId, CustomerId, InvoiceDate, BillingAddress, BillingCity, BillingState, BillingPostalCode,
         BillingCountry
HAVING count(*) >= 2
UNION ALL
SELECT 'music_invoice_line', InvoiceLineId, count(*) FROM music_invoice_line
GROUP BY InvoiceLineId, InvoiceId, TrackId, UnitPrice, Quantity HAVING count(*) >= 2
