"""Table schemas, fixed lookups and the integrity rules of the warehouse.

The warehouse is a star: ``order_items`` is the fact; ``order_headers``
(the orders table), ``customers``, ``products`` and ``regions`` are its
parents. Geography belongs to the order, not to the customer.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The fixed region lookup seeded into every warehouse: id, name.
REGION_MAP = ((1, "Central"), (2, "East"), (3, "South"), (4, "West"))

# Allowed values of the three enumerated columns.
SEGMENTS = ("Consumer", "Corporate", "Home Office")
CATEGORIES = ("Furniture", "Office Supplies", "Technology")
SHIP_MODES = ("Standard Class", "Second Class", "First Class", "Same Day")

# (table, column, allowed values) for the domain check.
ENUM_RULES = (
    ("customers", "segment", SEGMENTS),
    ("products", "category", CATEGORIES),
    ("order_headers", "ship_mode", SHIP_MODES),
)

SALES_TYPE = T.DecimalType(12, 4)

REGIONS = T.StructType([
    T.StructField("region_id", T.ShortType()),
    T.StructField("region_name", T.StringType()),
])
CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("segment", T.StringType()),
])
PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
])
ORDER_HEADERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("ship_date", T.DateType()),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("region_id", T.ShortType()),
])
ORDER_ITEMS = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("sales", SALES_TYPE),
])

WAREHOUSE_SCHEMAS = {
    "regions": REGIONS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "order_headers": ORDER_HEADERS,
    "order_items": ORDER_ITEMS,
}

# Primary keys, plus the unique region name.
KEY_RULES = (
    ("regions", "region_id"),
    ("regions", "region_name"),
    ("customers", "customer_id"),
    ("products", "product_id"),
    ("order_headers", "order_id"),
    ("order_items", "order_item_id"),
)

# Every column is required except the order's postal code.
NULLABLE_COLUMNS = {("order_headers", "postal_code")}

# (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_headers", "region_id", "regions", "region_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
)

# Character limits of the text columns.
MAX_LENGTHS = (
    ("regions", "region_name", 20),
    ("customers", "customer_id", 10),
    ("customers", "customer_name", 100),
    ("products", "product_id", 20),
    ("products", "product_name", 255),
    ("products", "sub_category", 50),
    ("order_headers", "order_id", 20),
    ("order_headers", "customer_id", 10),
    ("order_headers", "country", 50),
    ("order_headers", "city", 100),
    ("order_headers", "state", 50),
    ("order_headers", "postal_code", 10),
    ("order_items", "order_id", 20),
    ("order_items", "product_id", 20),
)

# Unsigned integer ranges: (table, column, upper bound).
RANGES = (
    ("order_items", "order_item_id", 4294967295),
    ("regions", "region_id", 255),
    ("order_headers", "region_id", 255),
)

# The raw export: every column is text except the line id and export time.
EXPORT_TEXT_COLUMNS = (
    "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "country", "city", "state", "postal_code",
    "region", "product_id", "category", "sub_category", "product_name",
    "sales", "source_file",
)
EXPORT = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in EXPORT_TEXT_COLUMNS]
    + [T.StructField("extracted_at", T.TimestampType())]
)

# The export's header names in a CSV file, and the column each becomes.
CSV_HEADERS = {
    "Row ID": "row_id", "Order ID": "order_id", "Order Date": "order_date",
    "Ship Date": "ship_date", "Ship Mode": "ship_mode",
    "Customer ID": "customer_id", "Customer Name": "customer_name",
    "Segment": "segment", "Country": "country", "City": "city",
    "State": "state", "Postal Code": "postal_code", "Region": "region",
    "Product ID": "product_id", "Category": "category",
    "Sub-Category": "sub_category", "Product Name": "product_name",
    "Sales": "sales",
}
