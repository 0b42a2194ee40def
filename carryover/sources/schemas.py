"""Declared schemas of the source (music store) and target (trading) databases.

The source schemas are what the extract promises; jobs read with them so that a
type drift fails loudly instead of flowing into the target.  The target schemas
are the exact column lists, order and types of the seven published tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS = T.TimestampNTZType()
PRICE = T.DecimalType(10, 2)
MONEY = T.DecimalType(19, 4)
DISCOUNT = T.DecimalType(5, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Source tables, keyed by table name.  The first column is the table's key.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "music_genre": _schema(("GenreId", LONG), ("Name", STR)),
    "music_artist": _schema(("ArtistId", LONG), ("Name", STR)),
    "music_album": _schema(("AlbumId", LONG), ("Title", STR), ("ArtistId", LONG)),
    "music_track": _schema(
        ("TrackId", LONG), ("Name", STR), ("AlbumId", LONG), ("MediaTypeId", LONG), ("GenreId", LONG),
        ("Composer", STR), ("Milliseconds", LONG), ("Bytes", LONG), ("UnitPrice", PRICE)),
    "music_employee": _schema(
        ("EmployeeId", LONG), ("LastName", STR), ("FirstName", STR), ("Title", STR), ("ReportsTo", LONG),
        ("BirthDate", TS), ("HireDate", TS), ("Address", STR), ("City", STR), ("State", STR),
        ("Country", STR), ("PostalCode", STR), ("Phone", STR), ("Email", STR)),
    "music_customer": _schema(
        ("CustomerId", LONG), ("FirstName", STR), ("LastName", STR), ("Company", STR), ("Address", STR),
        ("City", STR), ("State", STR), ("Country", STR), ("PostalCode", STR), ("Phone", STR),
        ("Fax", STR), ("Email", STR), ("SupportRepId", LONG)),
    "music_invoice": _schema(
        ("InvoiceId", LONG), ("CustomerId", LONG), ("InvoiceDate", TS), ("BillingAddress", STR),
        ("BillingCity", STR), ("BillingState", STR), ("BillingPostalCode", STR), ("BillingCountry", STR)),
    "music_invoice_line": _schema(
        ("InvoiceLineId", LONG), ("InvoiceId", LONG), ("TrackId", LONG), ("UnitPrice", PRICE),
        ("Quantity", INT)),
}

SOURCE_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SOURCE_SCHEMAS.items()}

# Rows already in the target, as the trading database holds them.
EXISTING_SCHEMAS: dict[str, T.StructType] = {
    "trade_employees": _schema(
        ("EmployeeID", LONG), ("LastName", STR), ("FirstName", STR), ("Title", STR), ("ReportsTo", LONG),
        ("BirthDate", TS), ("HireDate", TS), ("Address", STR), ("City", STR), ("Region", STR),
        ("Country", STR), ("PostalCode", STR), ("HomePhone", STR), ("Notes", STR)),
    "trade_customers": _schema(
        ("CustomerID", STR), ("CompanyName", STR), ("ContactName", STR), ("Address", STR), ("City", STR),
        ("Region", STR), ("PostalCode", STR), ("Country", STR), ("Phone", STR), ("Fax", STR)),
    "trade_orders": _schema(
        ("OrderID", LONG), ("CustomerID", STR), ("EmployeeID", LONG), ("OrderDate", TS),
        ("ShipAddress", STR), ("ShipCity", STR), ("ShipRegion", STR), ("ShipPostalCode", STR),
        ("ShipCountry", STR)),
    "trade_suppliers": _schema(
        ("SupplierID", LONG), ("CompanyName", STR), ("ContactName", STR), ("City", STR), ("Country", STR),
        ("Phone", STR)),
}

# The seven published target tables, in load order.
TARGET_SCHEMAS: dict[str, T.StructType] = {
    "Employees": EXISTING_SCHEMAS["trade_employees"],
    "Customers": EXISTING_SCHEMAS["trade_customers"],
    "Orders": EXISTING_SCHEMAS["trade_orders"],
    "Categories": _schema(("CategoryID", LONG), ("CategoryName", STR)),
    "Suppliers": EXISTING_SCHEMAS["trade_suppliers"],
    "Products": _schema(
        ("ProductID", LONG), ("ProductName", STR), ("SupplierID", LONG), ("CategoryID", LONG),
        ("UnitPrice", MONEY)),
    "Order Details": _schema(
        ("OrderID", LONG), ("ProductID", LONG), ("UnitPrice", MONEY), ("Quantity", INT),
        ("Discount", DISCOUNT)),
}

# Where each target table's existing rows come from; the other tables start empty.
EXISTING_TABLE_OF = {
    "Employees": "trade_employees",
    "Customers": "trade_customers",
    "Orders": "trade_orders",
    "Suppliers": "trade_suppliers",
}

# Key columns of the target tables (Order Details has a composite key).
TARGET_KEYS: dict[str, tuple[str, ...]] = {
    "Employees": ("EmployeeID",),
    "Customers": ("CustomerID",),
    "Orders": ("OrderID",),
    "Categories": ("CategoryID",),
    "Suppliers": ("SupplierID",),
    "Products": ("ProductID",),
    "Order Details": ("OrderID", "ProductID"),
}

# Target tables whose key the migration generates.
GENERATED_KEYS = {
    "Employees": "EmployeeID",
    "Orders": "OrderID",
    "Categories": "CategoryID",
    "Suppliers": "SupplierID",
    "Products": "ProductID",
}

# The twelve target string columns the migration widens, with their new widths
# in UTF-16 code units.
WIDENED_COLUMNS: tuple[tuple[str, str, int], ...] = (
    ("Customers", "CompanyName", 80),
    ("Customers", "ContactName", 60),
    ("Customers", "Address", 70),
    ("Customers", "City", 50),
    ("Customers", "Region", 40),
    ("Customers", "Country", 40),
    ("Orders", "ShipCity", 40),
    ("Orders", "ShipRegion", 40),
    ("Orders", "ShipCountry", 40),
    ("Categories", "CategoryName", 120),
    ("Suppliers", "CompanyName", 120),
    ("Products", "ProductName", 200),
)

# References between target tables: (child table, column, parent table, parent key).
TARGET_REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("Employees", "ReportsTo", "Employees", "EmployeeID"),
    ("Orders", "CustomerID", "Customers", "CustomerID"),
    ("Orders", "EmployeeID", "Employees", "EmployeeID"),
    ("Products", "SupplierID", "Suppliers", "SupplierID"),
    ("Products", "CategoryID", "Categories", "CategoryID"),
    ("Order Details", "OrderID", "Orders", "OrderID"),
    ("Order Details", "ProductID", "Products", "ProductID"),
)

# References between source tables: (child table, column, parent table, parent key).
SOURCE_REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("music_employee", "ReportsTo", "music_employee", "EmployeeId"),
    ("music_customer", "SupportRepId", "music_employee", "EmployeeId"),
    ("music_invoice", "CustomerId", "music_customer", "CustomerId"),
    ("music_invoice_line", "InvoiceId", "music_invoice", "InvoiceId"),
    ("music_invoice_line", "TrackId", "music_track", "TrackId"),
    ("music_track", "AlbumId", "music_album", "AlbumId"),
    ("music_track", "GenreId", "music_genre", "GenreId"),
    ("music_album", "ArtistId", "music_artist", "ArtistId"),
)

WIDTH_METADATA_KEY = "carryover.width"


def widths_of(table: str) -> dict[str, int]:
    """Widened column widths of one target table."""
    return {column: width for t, column, width in WIDENED_COLUMNS if t == table}
