"""DuckDB SQL text for the typing and pricing rules.

Reference SQL for a query states its result in plain SQL over the feed
tables, so tests can compare the Spark plan with an independent engine.
These helpers write the shared rules once; each query module keeps its own
SQL as a top-level constant built from them.
"""

from __future__ import annotations

from orderlake import schema as S


def trimmed(c: str) -> str:
    # Only U+0020 counts as space; DuckDB's one-argument trim strips more.
    return f"trim({c}, ' ')"


def blank_to_null(c: str) -> str:
    return f"CASE WHEN {trimmed(c)} = '' THEN NULL ELSE {c} END"


def parse_int(c: str) -> str:
    t = trimmed(c)
    v = f"TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS BIGINT)"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.0+)?') AND {v} BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST({v} AS INTEGER) END"
    )


def parse_decimal(c: str) -> str:
    t = trimmed(c)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DECIMAL(18,4)) END"


def parse_bool(c: str) -> str:
    t = f"lower({trimmed(c)})"
    return f"CASE WHEN {t} IN ('t','true','y','yes','1') THEN TRUE WHEN {t} IN ('f','false','n','no','0') THEN FALSE END"


def parse_date(c: str) -> str:
    t = trimmed(c)
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-(0[1-9]|1[0-2])') THEN TRY_CAST({t} || '-01' AS DATE) END"
    )


def typed(c: S.Column) -> str:
    if c.kind == S.ID:
        return f"CAST({c.name} AS BIGINT)"
    fn = {S.TEXT: blank_to_null, S.INT: parse_int, S.DECIMAL: parse_decimal, S.BOOL: parse_bool, S.DATE: parse_date}[c.kind]
    return fn(c.name)


def typed_select(columns, feed: str, keep: tuple[str, ...] = ()) -> str:
    """``SELECT`` of every column typed by its kind, plus ``keep`` as is."""
    parts = [f"{typed(c)} AS {c.name}" for c in columns] + list(keep)
    return f"SELECT {', '.join(parts)} FROM {feed}"


def weekday_index(d: str) -> str:
    n = f"(date_diff('day', DATE '1969-12-29', {d}))"
    return f"(5 * CAST(floor({n} / 7.0) AS BIGINT) + least((({n} % 7) + 7) % 7, 5))"


def business_days(start: str, end: str) -> str:
    return (
        f"CASE WHEN {start} IS NULL OR {end} IS NULL THEN NULL "
        f"ELSE CAST(greatest({weekday_index(end)} - {weekday_index(start)}, 0) AS INTEGER) END"
    )


def extended_price(q: str, p: str, d: str) -> str:
    return f"TRY_CAST(CAST({q} AS DECIMAL(10,0)) * ({p} - {d}) AS DECIMAL(18,4))"


def desc_nulls_last(cols) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


# Typed store tables as CTE bodies.
STORE_PRODUCTS_TYPED = typed_select(S.PRODUCT_COLUMNS, "product_feed")
STORE_HEADER = typed_select(S.HEADER_COLUMNS, "order_header_feed")
STORE_DETAIL = typed_select(S.DETAIL_COLUMNS, "order_detail_feed")

_SCORE = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in S.PRODUCT_ATTRIBUTES)
_TIES = ("ProductCategoryName", "ProductSubCategoryName", "ProductNumber")
_REST = [c for c in S.PRODUCT_ATTRIBUTES if c not in _TIES]
_PRODUCT_NAMES = ", ".join(c.name for c in S.PRODUCT_COLUMNS)

STORE_PRODUCTS = (
    f"SELECT {_PRODUCT_NAMES} FROM (SELECT *, row_number() OVER (PARTITION BY ProductID ORDER BY ({_SCORE}) DESC, "
    f"{desc_nulls_last(_TIES)}, {desc_nulls_last(_REST)}) AS rn FROM ({STORE_PRODUCTS_TYPED})) WHERE rn = 1"
)

_CATEGORY = (
    "CASE WHEN ProductSubCategoryName IN ('Gloves','Shorts','Socks','Tights','Vests') THEN 'Clothing' "
    "WHEN ProductSubCategoryName IN ('Locks','Lights','Headsets','Helmets','Pedals','Pumps') THEN 'Accessories' "
    "WHEN contains(ProductSubCategoryName, 'Frames') OR ProductSubCategoryName IN ('Wheels','Saddles') THEN 'Components' END"
)

PUBLISH_PRODUCT = (
    "SELECT ProductID, ProductDesc, ProductNumber, MakeFlag, "
    "CASE WHEN Color IS NULL OR trim(Color, ' ') = '' THEN 'N/A' ELSE Color END AS Color, "
    "SafetyStockLevel, ReorderPoint, StandardCost, ListPrice, Size, SizeUnitMeasureCode, Weight, WeightUnitMeasureCode, "
    f"CASE WHEN ProductCategoryName IS NULL OR trim(ProductCategoryName, ' ') = '' THEN {_CATEGORY} "
    "ELSE ProductCategoryName END AS ProductCategoryName, ProductSubCategoryName "
    f"FROM ({STORE_PRODUCTS})"
)

PUBLISH_ORDERS = (
    "SELECT d.SalesOrderID, d.SalesOrderDetailID, d.OrderQty, d.ProductID, d.UnitPrice, d.UnitPriceDiscount, "
    "h.OrderDate, h.ShipDate, h.OnlineOrderFlag, h.AccountNumber, h.CustomerID, h.SalesPersonID, "
    "h.Freight AS TotalOrderFreight, "
    f"{business_days('h.OrderDate', 'h.ShipDate')} AS LeadTimeInBusinessDays, "
    f"{extended_price('d.OrderQty', 'd.UnitPrice', 'd.UnitPriceDiscount')} AS TotalLineExtendedPrice "
    f"FROM ({STORE_DETAIL}) d JOIN ({STORE_HEADER}) h ON d.SalesOrderID = h.SalesOrderID"
)


def latest_per_key(columns, feed: str, key: str) -> str:
    """Current typed row per key: latest load, then file, then values."""
    names = ", ".join(c.name for c in columns)
    order = ["loaded_at DESC NULLS LAST", "file_id DESC NULLS LAST"] + [f"{c.name} DESC NULLS LAST" for c in columns if c.name != key]
    return (
        f"SELECT {names}, file_id, loaded_at FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {', '.join(order)}) AS rn "
        f"FROM ({typed_select(columns, feed, ('file_id', 'loaded_at'))}) WHERE {key} IS NOT NULL) WHERE rn = 1"
    )


CURRENT_HEADERS = latest_per_key(S.HEADER_COLUMNS, "order_header_feed", "SalesOrderID")
CURRENT_LINES = latest_per_key(S.DETAIL_COLUMNS, "order_detail_feed", "SalesOrderDetailID")

SALES_LINES_CURRENT = (
    "SELECT l.SalesOrderID, l.SalesOrderDetailID, l.OrderQty, l.ProductID, l.UnitPrice, l.UnitPriceDiscount, "
    "h.OrderDate, h.ShipDate, h.OnlineOrderFlag, h.CustomerID, h.SalesPersonID, h.Freight AS TotalOrderFreight, "
    f"{business_days('h.OrderDate', 'h.ShipDate')} AS LeadTimeInBusinessDays, "
    f"{extended_price('l.OrderQty', 'l.UnitPrice', 'l.UnitPriceDiscount')} AS TotalLineExtendedPrice, "
    "CAST(year(h.OrderDate) AS INTEGER) AS OrderYear, p.Color, p.ProductCategoryName "
    f"FROM ({CURRENT_LINES}) l JOIN ({CURRENT_HEADERS}) h ON l.SalesOrderID = h.SalesOrderID "
    f"LEFT JOIN ({PUBLISH_PRODUCT}) p ON l.ProductID = p.ProductID"
)
