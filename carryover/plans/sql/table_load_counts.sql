WITH
-- include: migration_views
, counts AS (
  SELECT 'Employees' AS target_table, (SELECT count(*) FROM trade_employees) AS existing_rows,
         (SELECT count(*) FROM src_employee) AS source_rows, (SELECT count(*) FROM new_employees) AS loaded_rows,
         0 AS dropped_rows,
         (SELECT count(*) FROM new_employees WHERE src_ref IS NOT NULL AND ReportsTo IS NULL) AS unresolved_refs
  UNION ALL
  SELECT 'Customers', (SELECT count(*) FROM trade_customers), (SELECT count(*) FROM src_customer),
         (SELECT count(*) FROM new_customers), 0, 0
  UNION ALL
  SELECT 'Orders', (SELECT count(*) FROM trade_orders), (SELECT count(*) FROM src_invoice),
         (SELECT count(*) FROM new_orders),
         (SELECT count(*) FROM src_invoice i WHERE NOT EXISTS (
            SELECT 1 FROM src_customer c WHERE c.CustomerId = i.CustomerId)),
         (SELECT count(*) FROM new_orders WHERE src_rep IS NOT NULL AND EmployeeID IS NULL)
  UNION ALL
  SELECT 'Categories', 0, (SELECT count(*) FROM src_genre), (SELECT count(*) FROM new_categories), 0, 0
  UNION ALL
  SELECT 'Suppliers', (SELECT count(*) FROM trade_suppliers), (SELECT count(*) FROM src_artist),
         (SELECT count(*) FROM new_suppliers), 0, 0
  UNION ALL
  SELECT 'Products', 0, (SELECT count(*) FROM src_track), (SELECT count(*) FROM new_products),
         (SELECT count(*) FROM src_track t WHERE NOT EXISTS (SELECT 1 FROM src_album a WHERE a.AlbumId = t.AlbumId)),
         (SELECT count(*) FROM new_products WHERE (src_artist IS NOT NULL AND SupplierID IS NULL)
                                               OR (src_genre IS NOT NULL AND CategoryID IS NULL))
  UNION ALL
  SELECT 'Order Details', 0, (SELECT count(*) FROM src_line), (SELECT count(*) FROM new_order_details),
         (SELECT count(*) FROM line_keys WHERE OrderID IS NULL OR ProductID IS NULL), 0)
SELECT target_table, existing_rows, source_rows, loaded_rows, dropped_rows, unresolved_refs,
       existing_rows + loaded_rows AS total_rows
FROM counts
