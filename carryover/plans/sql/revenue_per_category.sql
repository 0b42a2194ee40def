WITH
-- include: migration_views
, per_category AS (
  SELECT p.CategoryID, count(*) AS lines, sum(d.Quantity) AS quantity, sum(d.UnitPrice * d.Quantity) AS amount
  FROM new_order_details d JOIN new_products p ON d.ProductID = p.ProductID GROUP BY p.CategoryID)
SELECT coalesce(c.CategoryID, x.CategoryID) AS CategoryID, c.CategoryName,
       CAST(coalesce(x.lines, 0) AS BIGINT) AS lines, CAST(coalesce(x.quantity, 0) AS BIGINT) AS quantity,
       CAST(coalesce(x.amount, 0) AS DECIMAL(38,4)) AS amount
FROM new_categories c FULL JOIN per_category x ON c.CategoryID = x.CategoryID
