WITH
-- include: migration_views
, highest AS (SELECT coalesce(max(OrderID), 0) AS h FROM trade_orders),
load_1 AS (
  SELECT *, 1 AS load, (SELECT h FROM highest) + row_number() OVER (ORDER BY InvoiceId) AS OrderID
  FROM kept_invoice WHERE InvoiceDate < TIMESTAMP '2020-01-01 00:00:00'),
load_2 AS (
  SELECT *, 2 AS load,
         (SELECT coalesce(max(OrderID), (SELECT h FROM highest)) FROM load_1) + row_number() OVER (ORDER BY InvoiceId)
           AS OrderID
  FROM kept_invoice WHERE InvoiceDate >= TIMESTAMP '2020-01-01 00:00:00'),
loads AS (SELECT * FROM load_1 UNION ALL SELECT * FROM load_2)
SELECT l.InvoiceId AS source_invoice_id, l.load, l.OrderID, CAST(l.CustomerId AS VARCHAR) AS CustomerID,
       em.new_key AS EmployeeID, l.InvoiceDate AS OrderDate, l.BillingAddress AS ShipAddress,
       l.BillingCity AS ShipCity, l.BillingState AS ShipRegion, l.BillingPostalCode AS ShipPostalCode,
       l.BillingCountry AS ShipCountry
FROM loads l LEFT JOIN employee_map em ON l.SupportRepId = em.old_key
