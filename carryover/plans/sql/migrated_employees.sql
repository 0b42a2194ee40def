WITH
-- include: migration_views
SELECT EmployeeID, LastName, FirstName, Title, ReportsTo, BirthDate, HireDate, Address, City, Region, Country,
       PostalCode, HomePhone, Notes FROM trade_employees
UNION ALL
SELECT EmployeeID, LastName, FirstName, Title, ReportsTo, BirthDate, HireDate, Address, City, Region, Country,
       PostalCode, HomePhone, Notes FROM new_employees
