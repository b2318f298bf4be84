"""Names and shapes of the three source datasets and the layers built on them."""

from __future__ import annotations

from dataclasses import dataclass

PRODUCTS = "products"
HEADER = "sales_order_header"
DETAIL = "sales_order_detail"
DATASETS = (PRODUCTS, HEADER, DETAIL)

# Feed table holding the landed rows of each dataset.
FEED_TABLES = {
    PRODUCTS: "product_feed",
    HEADER: "order_header_feed",
    DETAIL: "order_detail_feed",
}
LANDED_FILES = "landed_files"

# Landing columns added to every feed row: the landed file and the write time.
FILE_ID = "file_id"
LOADED_AT = "loaded_at"

# Column kinds of the store layer. "id" columns arrive already typed as bigint.
ID, TEXT, INT, DECIMAL, BOOL, DATE = "id", "text", "int", "decimal", "bool", "date"


@dataclass(frozen=True)
class Column:
    name: str
    kind: str


# Required source columns, in the order the contract names them, with the
# store-layer kind of each one.
PRODUCT_COLUMNS = (
    Column("ProductID", ID),
    Column("ProductDesc", TEXT),
    Column("ProductNumber", TEXT),
    Column("MakeFlag", BOOL),
    Column("Color", TEXT),
    Column("SafetyStockLevel", INT),
    Column("ReorderPoint", INT),
    Column("StandardCost", DECIMAL),
    Column("ListPrice", DECIMAL),
    Column("Size", TEXT),
    Column("SizeUnitMeasureCode", TEXT),
    Column("Weight", DECIMAL),
    Column("WeightUnitMeasureCode", TEXT),
    Column("ProductCategoryName", TEXT),
    Column("ProductSubCategoryName", TEXT),
)

HEADER_COLUMNS = (
    Column("SalesOrderID", ID),
    Column("OrderDate", DATE),
    Column("ShipDate", DATE),
    Column("OnlineOrderFlag", BOOL),
    Column("AccountNumber", TEXT),
    Column("CustomerID", ID),
    Column("SalesPersonID", ID),
    Column("Freight", DECIMAL),
)

DETAIL_COLUMNS = (
    Column("SalesOrderID", ID),
    Column("SalesOrderDetailID", ID),
    Column("OrderQty", INT),
    Column("ProductID", ID),
    Column("UnitPrice", DECIMAL),
    Column("UnitPriceDiscount", DECIMAL),
)

COLUMNS = {PRODUCTS: PRODUCT_COLUMNS, HEADER: HEADER_COLUMNS, DETAIL: DETAIL_COLUMNS}

REQUIRED_COLUMNS = {ds: tuple(c.name for c in cols) for ds, cols in COLUMNS.items()}

# Intended key of each dataset.
KEYS = {PRODUCTS: "ProductID", HEADER: "SalesOrderID", DETAIL: "SalesOrderDetailID"}

# The fourteen product attributes that count towards a row's completeness.
PRODUCT_ATTRIBUTES = tuple(c.name for c in PRODUCT_COLUMNS[1:])

# The ten tables a full refresh writes, in dependency order.
RAW_TABLES = {PRODUCTS: "raw_products", HEADER: "raw_sales_order_header", DETAIL: "raw_sales_order_detail"}
STORE_TABLES = {PRODUCTS: "store_products", HEADER: "store_sales_order_header", DETAIL: "store_sales_order_detail"}
PUBLISH_PRODUCT = "publish_product"
PUBLISH_ORDERS = "publish_orders"
TOP_COLOR = "analysis_top_color_by_year"
AVG_LEADTIME = "analysis_avg_leadtime_by_category"
ALL_TABLES = (
    RAW_TABLES[PRODUCTS], RAW_TABLES[HEADER], RAW_TABLES[DETAIL],
    STORE_TABLES[PRODUCTS], STORE_TABLES[HEADER], STORE_TABLES[DETAIL],
    PUBLISH_PRODUCT, PUBLISH_ORDERS, TOP_COLOR, AVG_LEADTIME,
)
