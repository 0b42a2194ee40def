-- Shared definitions of the migration in plain SQL: distinct source rows, the
-- five key maps and the new rows of every target table.  Other files include
-- these views after their WITH keyword.
src_employee AS (SELECT DISTINCT * FROM music_employee),
src_customer AS (SELECT DISTINCT * FROM music_customer),
src_invoice AS (SELECT DISTINCT * FROM music_invoice),
src_line AS (SELECT DISTINCT * FROM music_invoice_line),
src_genre AS (SELECT DISTINCT * FROM music_genre),
src_artist AS (SELECT DISTINCT * FROM music_artist),
src_album AS (SELECT DISTINCT * FROM music_album),
src_track AS (SELECT DISTINCT * FROM music_track),
customer_reps AS (SELECT DISTINCT CustomerId, SupportRepId FROM src_customer),
kept_invoice AS (
  SELECT i.*, c.SupportRepId FROM src_invoice i JOIN customer_reps c ON i.CustomerId = c.CustomerId),
album_artists AS (SELECT DISTINCT AlbumId, ArtistId FROM src_album),
kept_track AS (
  SELECT t.TrackId, t.Name, t.GenreId, t.UnitPrice, a.ArtistId
  FROM src_track t JOIN album_artists a ON t.AlbumId = a.AlbumId),
employee_map AS (
  SELECT EmployeeId AS old_key,
         (SELECT coalesce(max(EmployeeID), 0) FROM trade_employees) + row_number() OVER (ORDER BY EmployeeId) AS new_key
  FROM src_employee),
order_map AS (
  SELECT InvoiceId AS old_key,
         (SELECT coalesce(max(OrderID), 0) FROM trade_orders) + row_number() OVER (ORDER BY InvoiceId) AS new_key
  FROM kept_invoice),
supplier_map AS (
  SELECT ArtistId AS old_key,
         (SELECT coalesce(max(SupplierID), 0) FROM trade_suppliers) + row_number() OVER (ORDER BY ArtistId) AS new_key
  FROM src_artist),
category_map AS (SELECT GenreId AS old_key, row_number() OVER (ORDER BY GenreId) AS new_key FROM src_genre),
product_map AS (SELECT TrackId AS old_key, row_number() OVER (ORDER BY TrackId) AS new_key FROM kept_track),
new_employees AS (
  SELECT m.new_key AS EmployeeID, e.LastName, e.FirstName, e.Title, r.new_key AS ReportsTo, e.BirthDate,
         e.HireDate, e.Address, e.City, e.State AS Region, e.Country, e.PostalCode, e.Phone AS HomePhone,
         CAST(NULL AS VARCHAR) AS Notes, e.ReportsTo AS src_ref
  FROM src_employee e JOIN employee_map m ON e.EmployeeId = m.old_key
  LEFT JOIN employee_map r ON e.ReportsTo = r.old_key),
new_customers AS (
  SELECT CAST(CustomerId AS VARCHAR) AS CustomerID, Company AS CompanyName,
         FirstName || ' ' || LastName AS ContactName, Address, City, State AS Region, PostalCode, Country,
         Phone, Fax
  FROM src_customer),
new_orders AS (
  SELECT o.new_key AS OrderID, CAST(k.CustomerId AS VARCHAR) AS CustomerID, em.new_key AS EmployeeID,
         k.InvoiceDate AS OrderDate, k.BillingAddress AS ShipAddress, k.BillingCity AS ShipCity,
         k.BillingState AS ShipRegion, k.BillingPostalCode AS ShipPostalCode, k.BillingCountry AS ShipCountry,
         k.SupportRepId AS src_rep
  FROM kept_invoice k JOIN order_map o ON k.InvoiceId = o.old_key
  LEFT JOIN employee_map em ON k.SupportRepId = em.old_key),
new_categories AS (
  SELECT m.new_key AS CategoryID, g.Name AS CategoryName FROM src_genre g JOIN category_map m ON g.GenreId = m.old_key),
new_suppliers AS (
  SELECT m.new_key AS SupplierID, a.Name AS CompanyName, CAST(NULL AS VARCHAR) AS ContactName,
         CAST(NULL AS VARCHAR) AS City, CAST(NULL AS VARCHAR) AS Country, CAST(NULL AS VARCHAR) AS Phone
  FROM src_artist a JOIN supplier_map m ON a.ArtistId = m.old_key),
new_products AS (
  SELECT p.new_key AS ProductID, k.Name AS ProductName, s.new_key AS SupplierID, c.new_key AS CategoryID,
         CAST(k.UnitPrice AS DECIMAL(19,4)) AS UnitPrice, k.ArtistId AS src_artist, k.GenreId AS src_genre
  FROM kept_track k JOIN product_map p ON k.TrackId = p.old_key
  LEFT JOIN supplier_map s ON k.ArtistId = s.old_key
  LEFT JOIN category_map c ON k.GenreId = c.old_key),
line_keys AS (
  SELECT l.InvoiceLineId, o.new_key AS OrderID, p.new_key AS ProductID, l.InvoiceId, l.TrackId, l.UnitPrice,
         l.Quantity
  FROM src_line l LEFT JOIN order_map o ON l.InvoiceId = o.old_key LEFT JOIN product_map p ON l.TrackId = p.old_key),
new_order_details AS (
  SELECT OrderID, ProductID, CAST(UnitPrice AS DECIMAL(19,4)) AS UnitPrice, Quantity,
         CAST(0 AS DECIMAL(5,4)) AS Discount
  FROM line_keys WHERE OrderID IS NOT NULL AND ProductID IS NOT NULL),
order_line_totals AS (
  SELECT OrderID, count(*) AS lines, sum(Quantity) AS quantity, sum(UnitPrice * Quantity) AS amount
  FROM new_order_details GROUP BY OrderID)
