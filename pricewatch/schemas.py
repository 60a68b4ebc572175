"""Declared schemas for every table the jobs read or write, and the table contracts.

Nothing is inferred: every read passes one of these schemas, so a changed or dirty input
shows up as nulls that the contract checks report, never as a silently different type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------------------------------------
# Landed inputs

WATCHLIST = T.StructType([
    T.StructField("search_terms", T.StringType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("product_category", T.StringType()),
    T.StructField("product_name", T.StringType()),
])

# The flat listing as archived by the daily search (one row per search result).
LISTING_SNAPSHOTS = T.StructType([
    T.StructField("search_date", T.DateType()),
    T.StructField("search_terms", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("condition", T.StringType()),
    T.StructField("currency_id", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("original_price", T.DoubleType()),
    T.StructField("installments_quantity", T.IntegerType()),
    T.StructField("installments_rate", T.DoubleType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType(), True)),
    T.StructField("seller_id", T.LongType()),
    T.StructField("seller_nickname", T.StringType()),
    T.StructField("address_state_id", T.StringType()),
    T.StructField("address_state_name", T.StringType()),
    T.StructField("seller_reputation", T.StringType()),
    T.StructField("shipping_pick_up", T.BooleanType()),
    T.StructField("shipping_free", T.BooleanType()),
    T.StructField("shipping_logistic_type", T.StringType()),
])

SNAPSHOT_COLUMNS = [f.name for f in LISTING_SNAPSHOTS.fields]

SEARCH_PAGES = T.StructType([
    T.StructField("search_date", T.DateType()),
    T.StructField("search_terms", T.StringType()),
    T.StructField("offset", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

PRICE_ANALYSIS = T.StructType([
    T.StructField("search_date", T.DateType()),
    T.StructField("search_terms", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("median", T.DoubleType()),
    T.StructField("min", T.DoubleType()),
])

PRICE_ANALYSIS_COLUMNS = [f.name for f in PRICE_ANALYSIS.fields]

DAILY_SERIES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

# ---------------------------------------------------------------------------------------------
# The parts of a search response body the jobs use. Unknown fields are ignored on read.

PAGING = T.StructType([
    T.StructField("total", T.IntegerType()),
    T.StructField("primary_results", T.IntegerType()),
    T.StructField("offset", T.IntegerType()),
    T.StructField("limit", T.IntegerType()),
])

RESULT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("condition", T.StringType()),
    T.StructField("currency_id", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("original_price", T.DoubleType()),
    T.StructField("installments", T.StructType([
        T.StructField("quantity", T.IntegerType()),
        T.StructField("rate", T.DoubleType()),
    ])),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("attributes", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("value_name", T.StringType()),
    ]))),
    T.StructField("seller", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("nickname", T.StringType()),
        T.StructField("seller_reputation", T.StructType([T.StructField("level_id", T.StringType())])),
    ])),
    T.StructField("address", T.StructType([
        T.StructField("state_id", T.StringType()),
        T.StructField("state_name", T.StringType()),
    ])),
    T.StructField("shipping", T.StructType([
        T.StructField("store_pick_up", T.BooleanType()),
        T.StructField("free_shipping", T.BooleanType()),
        T.StructField("logistic_type", T.StringType()),
    ])),
])

# ---------------------------------------------------------------------------------------------
# Output tables

FLAT_LISTING = T.StructType(
    LISTING_SNAPSHOTS.fields[:2]
    + [T.StructField("offset", T.IntegerType()), T.StructField("position", T.IntegerType())]
    + [f if f.name != "seller_id" else T.StructField("seller_id", T.StringType())
       for f in LISTING_SNAPSHOTS.fields[2:]]
)

PRODUCTS_FILTERED = T.StructType([
    T.StructField("search_date", T.DateType()),
    T.StructField("search_terms", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("condition", T.StringType()),
    T.StructField("currency_id", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("original_price", T.DoubleType()),
    T.StructField("installments_quantity", T.IntegerType()),
    T.StructField("installments_rate", T.DoubleType()),
    T.StructField("tags", T.StringType()),
    T.StructField("attributes", T.StringType()),
    T.StructField("seller_id", T.StringType()),
    T.StructField("seller_nickname", T.StringType()),
    T.StructField("address_state_id", T.StringType()),
    T.StructField("address_state_name", T.StringType()),
    T.StructField("seller_reputation", T.StringType()),
    T.StructField("shipping_pick_up", T.BooleanType()),
    T.StructField("shipping_free", T.BooleanType()),
    T.StructField("shipping_logistic_type", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("product_name", T.StringType()),
])

PRODUCTS_FILTERED_COLUMNS = [f.name for f in PRODUCTS_FILTERED.fields]

BAR_FIELDS = ["open", "high", "low", "close", "adj_close", "volume", "dividend_amount", "split_coef"]

DAILY_BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("dividend_amount", T.DoubleType()),
    T.StructField("split_coef", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("bar_index", T.IntegerType()),
])

DAILY_BARS_NO_INDEX = T.StructType(DAILY_BARS.fields[:-1])

# The latest usable landing of each page, as kept by the streaming flattener.
LATEST_PAGE = T.StructType([
    T.StructField("search_date", T.DateType()),
    T.StructField("search_terms", T.StringType()),
    T.StructField("offset", T.IntegerType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

SEARCH_METADATA = T.StructType([
    T.StructField("search_date", T.DateType()),
    T.StructField("search_terms", T.StringType()),
    T.StructField("site_id", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("paging_total", T.IntegerType()),
    T.StructField("primary_results", T.IntegerType()),
    T.StructField("paging_offset", T.IntegerType()),
    T.StructField("paging_limit", T.IntegerType()),
])

# One row per finished load of a history table.
LOAD_RECORD = T.StructType([
    T.StructField("number", T.IntegerType()),
    T.StructField("load", T.StringType()),
    T.StructField("days", T.ArrayType(T.DateType())),
    T.StructField("replaced", T.ArrayType(T.DateType())),
])

PAGE_STATUS_COUNTS = T.StructType([
    T.StructField("search_date", T.DateType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("pages", T.LongType()),
])

# ---------------------------------------------------------------------------------------------
# Table contracts: what the warehouse tables declare. A column is (name, type name, byte limit
# or None, required). Byte limits are the declared varchar sizes, counted in UTF-8 bytes.

PRODUCTS_FILTERED_CONTRACT = [
    ("search_date", "date", None, True),
    ("search_terms", "string", 256, True),
    ("id", "string", 50, True),
    ("title", "string", 256, True),
    ("condition", "string", 50, True),
    ("currency_id", "string", 50, True),
    ("price", "double", None, True),
    ("original_price", "double", None, False),
    ("installments_quantity", "int", None, True),
    ("installments_rate", "double", None, True),
    ("tags", "string", 500, False),
    ("attributes", "string", 500, False),
    ("seller_id", "string", 50, True),
    ("seller_nickname", "string", 100, True),
    ("address_state_id", "string", 50, True),
    ("address_state_name", "string", 100, True),
    ("seller_reputation", "string", 50, False),
    ("shipping_pick_up", "boolean", None, True),
    ("shipping_free", "boolean", None, True),
    ("shipping_logistic_type", "string", 50, True),
    ("product_category", "string", 50, True),
    ("product_name", "string", 100, True),
]

PRICE_ANALYSIS_CONTRACT = [
    ("search_date", "date", None, True),
    ("search_terms", "string", 256, True),
    ("count", "bigint", None, True),
    ("mean", "double", None, True),
    ("median", "double", None, True),
    ("min", "double", None, True),
]

# Daily bar table: every column required; numeric columns declared as decimal(precision, scale)
# or as a 32-bit integer.
DAILY_BARS_CONTRACT = [
    ("open", "decimal", (6, 3)),
    ("high", "decimal", (6, 3)),
    ("low", "decimal", (6, 3)),
    ("close", "decimal", (6, 3)),
    ("adj_close", "decimal", (6, 3)),
    ("volume", "int32", None),
    ("dividend_amount", "decimal", (4, 3)),
    ("split_coef", "decimal", (3, 3)),
]

WATCHLIST_LIMITS = {"search_terms": 256, "product_category": 50, "product_name": 100}


def type_name(data_type: T.DataType) -> str:
    """The short SQL name of a type as used in the contracts ('string', 'double', 'date', ...)."""
    return data_type.simpleString()
