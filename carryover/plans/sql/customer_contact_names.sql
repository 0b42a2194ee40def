WITH
-- include: migration_views
SELECT CustomerId, FirstName || ' ' || LastName AS ContactName,
       CAST(length(FirstName || ' ' || LastName)
            + length(regexp_replace(FirstName || ' ' || LastName, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER)
         AS utf16_units
FROM src_customer
