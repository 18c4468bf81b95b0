"""Declared schemas, table names and partition columns of the warehouse."""

from pyspark.sql import types as T

# The seven keys every accepted catalogue record must carry.
REQUIRED_KEYS = ["asin", "title", "price", "related", "salesRank", "brand", "categories"]

RELATED_TYPE = T.MapType(T.StringType(), T.ArrayType(T.StringType()))
SALES_RANK_TYPE = T.MapType(T.StringType(), T.LongType())
CATEGORIES_TYPE = T.ArrayType(T.ArrayType(T.StringType()))


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw inputs.
RATING_LINES = _struct(("line_id", T.LongType()), ("source", T.StringType()), ("value", T.StringType()))
CATALOG_LINES = _struct(("line_id", T.LongType()), ("value", T.StringType()))
REVIEW_STREAM = _struct(
    ("event_id", T.LongType()),
    ("user_id", T.StringType()),
    ("asin", T.StringType()),
    ("rating", T.DoubleType()),
    ("review_ts", T.TimestampType()),
    ("arrival_ts", T.TimestampType()),
)
CATALOG_CHANGES = _struct(
    ("change_id", T.LongType()),
    ("asin", T.StringType()),
    ("changed_at", T.TimestampType()),
    ("op", T.StringType()),
    ("value", T.StringType()),
)

# Staging tables.
RATINGS = _struct(
    ("user", T.StringType()),
    ("asin", T.StringType()),
    ("rating", T.LongType()),
    ("review_date", T.TimestampNTZType()),
)
METADATA = _struct(
    ("asin", T.StringType()),
    ("title", T.StringType()),
    ("price", T.DoubleType()),
    ("related", RELATED_TYPE),
    ("salesRank", SALES_RANK_TYPE),
    ("brand", T.StringType()),
    ("categories", CATEGORIES_TYPE),
)
RAW_EDGES = _struct(("asin", T.StringType()), ("related_asin", T.StringType()), ("relation_type", T.StringType()))
RAW_RANKS = _struct(("asin", T.StringType()), ("product_category", T.StringType()), ("sales_rank", T.LongType()))
RAW_CATS = _struct(("asin", T.StringType()), ("product_category", T.StringType()))

STATS_FIELDS = [
    ("review_count", T.LongType()),
    ("avg_rating", T.DoubleType()),
    ("min_rating", T.LongType()),
    ("max_rating", T.LongType()),
    ("first_review_date", T.TimestampNTZType()),
    ("last_review_date", T.TimestampNTZType()),
]

# Warehouse tables.
FACT = _struct(
    ("user", T.StringType()),
    ("asin", T.StringType()),
    ("rating", T.LongType()),
    ("review_date", T.TimestampNTZType()),
    ("review_year", T.IntegerType()),
    ("review_month", T.IntegerType()),
    ("review_day", T.IntegerType()),
)
PRODUCT_STATS = _struct(("asin", T.StringType()), *STATS_FIELDS)
USER_STATS = _struct(("user", T.StringType()), *STATS_FIELDS)
PRODUCTS = _struct(("asin", T.StringType()), ("brand", T.StringType()), ("title", T.StringType()), ("price", T.DoubleType()))
EDGES = RAW_EDGES
BEST_RANK = _struct(("asin", T.StringType()), ("sales_rank", T.LongType()))
CAT_RANKS = _struct(("asin", T.StringType()), ("sales_rank", T.LongType()), ("product_category", T.StringType()))
CATS = RAW_CATS

PRODUCT_COLUMNS = ["asin", "brand", "title", "price"]
STATS_COLUMNS = [name for name, _ in STATS_FIELDS]
DATE_PARTITIONS = ["review_year", "review_month", "review_day"]
CATEGORY_PARTITIONS = ["product_category"]

# Warehouse table name -> (schema, partition columns).  Names are the ones
# downstream users already query.
WAREHOUSE_TABLES = {
    "product_review_record_fact": (FACT, DATE_PARTITIONS),
    "product_review_dimension": (PRODUCT_STATS, []),
    "product_dimension": (PRODUCTS, []),
    "product_related_product_dimension": (EDGES, []),
    "product_sales_rank_by_category_dimension": (CAT_RANKS, CATEGORY_PARTITIONS),
    "product_sales_rank_dimension": (BEST_RANK, []),
    "product_category_dimension": (CATS, CATEGORY_PARTITIONS),
    "user_review_dimension": (USER_STATS, []),
}

STAGING_TABLES = {
    "product_review_record_staging": (RATINGS, []),
    "metadata_staging": (METADATA, []),
}
