WITH
-- include: migration_views
, kept_lines AS (
  SELECT * FROM src_line
  WHERE InvoiceId IN (SELECT InvoiceId FROM kept_invoice) AND TrackId IN (SELECT TrackId FROM kept_track)),
measures AS (
  SELECT 'Employees' AS target_table, 'rows' AS measure, (SELECT count(*) FROM src_employee) AS s,
         (SELECT count(*) FROM new_employees) AS t
  UNION ALL SELECT 'Customers', 'rows', (SELECT count(*) FROM src_customer), (SELECT count(*) FROM new_customers)
  UNION ALL SELECT 'Orders', 'rows', (SELECT count(*) FROM kept_invoice), (SELECT count(*) FROM new_orders)
  UNION ALL SELECT 'Categories', 'rows', (SELECT count(*) FROM src_genre), (SELECT count(*) FROM new_categories)
  UNION ALL SELECT 'Suppliers', 'rows', (SELECT count(*) FROM src_artist), (SELECT count(*) FROM new_suppliers)
  UNION ALL SELECT 'Products', 'rows', (SELECT count(*) FROM kept_track), (SELECT count(*) FROM new_products)
  UNION ALL SELECT 'Products', 'unit_price', (SELECT sum(UnitPrice) FROM kept_track),
                   (SELECT sum(UnitPrice) FROM new_products)
  UNION ALL SELECT 'Order Details', 'rows', (SELECT count(*) FROM kept_lines),
                   (SELECT count(*) FROM new_order_details)
  UNION ALL SELECT 'Order Details', 'quantity', (SELECT sum(Quantity) FROM kept_lines),
                   (SELECT sum(Quantity) FROM new_order_details)
  UNION ALL SELECT 'Order Details', 'amount', (SELECT sum(UnitPrice * Quantity) FROM kept_lines),
                   (SELECT sum(UnitPrice * Quantity) FROM new_order_details))
SELECT target_table, measure, CAST(coalesce(s, 0) AS DECIMAL(38,4)) AS source_value,
       CAST(coalesce(t, 0) AS DECIMAL(38,4)) AS target_value,
       CAST(coalesce(s, 0) AS DECIMAL(38,4)) = CAST(coalesce(t, 0) AS DECIMAL(38,4)) AS equal
FROM measures
