"""Small invented sales exports shared by the tests."""

import datetime as dt

PRODUCT_HEADER = [
    "ProductID", "ProductDesc", "ProductNumber", "MakeFlag", "Color", "SafetyStockLevel", "ReorderPoint", "StandardCost",
    "ListPrice", "Size", "SizeUnitMeasureCode", "Weight", "WeightUnitMeasureCode", "ProductCategoryName", "ProductSubCategoryName",
]
HEADER_HEADER = ["SalesOrderID", "OrderDate", "ShipDate", "OnlineOrderFlag", "AccountNumber", "CustomerID", "SalesPersonID", "Freight"]
DETAIL_HEADER = ["SalesOrderID", "SalesOrderDetailID", "OrderQty", "ProductID", "UnitPrice", "UnitPriceDiscount"]

# Small invented sales exports; quoted spaces are significant.
GOLDEN_PRODUCTS = [
    (1, "Tour bike", "BK-1", "True", "Red", "100", "75", "400.5", "999.99", "48", "CM", "20.5", "LB", "Bikes", "Road Frames"),
    (2, "Glove", "GL-2", "False", None, "4", "3", "9.15935", "24.49", "M", None, None, None, None, "Gloves"),
    (3, "Helmet", "HL-3", "0", " ", "4", "3", "13", "34.99", None, None, None, None, " ", "Helmets"),
    (4, "Frame", "FR-4", "1", "Black", "500", "375", "200", "350", "58", "CM", "2.24", "LB", None, "Road Frames"),
    (4, "Frame", None, "1", None, None, None, None, None, None, None, None, None, "Zzz", "Road Frames"),
    (5, "Wheel", "WH-5", "True", "Blue", "500", "375", "30", "60", None, None, None, None, None, "Wheels"),
    (5, "Wheel", "WH-9", "True", "Silver", "500", "375", "30", "60", None, None, None, None, None, "Saddles"),
    (6, "Decal", "DC-6", "False", "Blue", "4", "3", "1", "2", None, None, None, None, None, "frames"),
    (7, "Sock", "SO-7", "False", "White", "4", "3", "1", "2", None, None, None, None, None, "Socks "),
]
GOLDEN_HEADERS = [
    (10, "2021-01-04", "2021-01-11", "True", "AC-1", 1, None, "5.5"),
    (11, "2021-01-08", "2021-01-11", "False", "AC-2", 2, 279, "1"),
    (12, "2021-01-09", "2021-01-11", "False", " ", 2, 279, "1"),
    (13, "2022-03", "2022-03-08", "True", "AC-3", 3, None, "2.25"),
    (14, "2022-06-10", "2022-06-01", "True", "AC-3", 3, None, "0"),
    (15, "06/01/2022", "2022-06-09", "False", "AC-4", 4, 280, "3"),
    (16, " 2022-07-01 ", None, "False", "AC-4", 4, 280, "3"),
    (17, "2023-01-02", "2023-01-02", "True", "AC-5", 5, None, "4"),
]
GOLDEN_DETAIL = [
    (10, 1, "2", 1, "100", "0.1"),
    (10, 2, "3", 2, "20", "0"),
    (11, 3, "4", 3, "35", "0"),
    (12, 4, "1", 4, "50", "0"),
    (13, 5, "1", 4, "120", "0"),
    (14, 6, "1", 5, "60", "0"),
    (16, 7, "30", 6, "2", "0"),
    (15, 8, "5", 7, "2", "0"),
    (13, 9, "-1", 1, "100", "0"),
]

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def write_feeds(spark, folder, products=GOLDEN_PRODUCTS, headers=GOLDEN_HEADERS, detail=GOLDEN_DETAIL, header_columns=None):
    """Write the three feeds and their landed-file registry as Parquet tables."""
    header_columns = header_columns or {}
    files = [
        (1, "products", "landing/products/p1.csv", header_columns.get("products", PRODUCT_HEADER), T0),
        (2, "sales_order_header", "landing/h/h2.csv", header_columns.get("sales_order_header", HEADER_HEADER), T0),
        (3, "sales_order_detail", "landing/d/d3.csv", header_columns.get("sales_order_detail", DETAIL_HEADER), T0),
    ]
    spark.createDataFrame(files, "file_id bigint, dataset string, file_name string, header_columns array<string>, landed_at timestamp").write.mode(
        "overwrite"
    ).parquet(f"{folder}/landed_files.parquet")
    prod_schema = "ProductID bigint, " + ", ".join(f"{c} string" for c in PRODUCT_HEADER[1:]) + ", file_id bigint, loaded_at timestamp"
    spark.createDataFrame([r + (1, T0) for r in products], prod_schema).write.mode("overwrite").parquet(f"{folder}/product_feed.parquet")
    head_schema = (
        "SalesOrderID bigint, OrderDate string, ShipDate string, OnlineOrderFlag string, AccountNumber string, "
        "CustomerID bigint, SalesPersonID bigint, Freight string, file_id bigint, loaded_at timestamp"
    )
    spark.createDataFrame([r + (2, T0) for r in headers], head_schema).write.mode("overwrite").parquet(f"{folder}/order_header_feed.parquet")
    det_schema = (
        "SalesOrderID bigint, SalesOrderDetailID bigint, OrderQty string, ProductID bigint, UnitPrice string, "
        "UnitPriceDiscount string, file_id bigint, loaded_at timestamp"
    )
    spark.createDataFrame([r + (3, T0) for r in detail], det_schema).write.mode("overwrite").parquet(f"{folder}/order_detail_feed.parquet")
    return folder
