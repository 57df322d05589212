"""Readers for the five raw shop exports.

Each table is read by column name and cast to its declared type, so extra
columns in the files are ignored, a column that cannot be cast fails the
read (ANSI mode), and Parquet pushdown and pruning stay intact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .files import read_options

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("acquisition_channel", T.StringType()),
        T.StructField("customer_segment", T.StringType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("unit_cost", T.DecimalType(18, 2)),
        T.StructField("list_price", T.DecimalType(18, 2)),
    ]
)

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("device", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("discount_pct", T.DecimalType(5, 4)),
        T.StructField("shipping_fee", T.DecimalType(18, 2)),
        T.StructField("status", T.StringType()),
    ]
)

ARRIVAL_FIELDS = [
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
]

RAW_ORDER_SCHEMA = T.StructType(list(ORDER_SCHEMA.fields) + ARRIVAL_FIELDS)

ORDER_ITEM_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(18, 2)),
    ]
)

RETURN_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("returned", T.IntegerType()),
        T.StructField("return_date", T.DateType()),
        T.StructField("return_reason", T.StringType()),
        T.StructField("refund_amount", T.DecimalType(18, 2)),
    ]
)

RAW_SCHEMAS = {
    "raw_customers": CUSTOMER_SCHEMA,
    "raw_products": PRODUCT_SCHEMA,
    "raw_orders": RAW_ORDER_SCHEMA,
    "raw_order_items": ORDER_ITEM_SCHEMA,
    "raw_returns": RETURN_SCHEMA,
}

ORDER_COLUMNS = [f.name for f in ORDER_SCHEMA.fields]


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast each to its type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read ``<raw_dir>/<name>.parquet`` with the table's declared schema.

    Giving the reader the schema skips footer-based schema inference, and the
    scan reads only the declared columns.
    """
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{raw_dir.rstrip('/')}/{name}.parquet")


def _parsed(field: T.StructField) -> Column:
    """The typed value of a text column; anything that is not exactly such a value is an error."""
    text = F.col(field.name)
    value = text.try_cast(field.dataType)
    good = value.isNotNull()
    if isinstance(field.dataType, T.DecimalType):
        # A cast alone would round surplus digits away.
        good = good & (text.try_cast("decimal(38,15)") == value)
    problem = F.concat(F.lit(f"column {field.name} cannot hold '"), text, F.lit("'"))
    return F.when(text.isNull() | F.coalesce(good, F.lit(False)), value).otherwise(F.raise_error(problem)).alias(field.name)


def read_raw_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one headed UTF-8 CSV export (a file, or a folder of them) as typed columns.

    Columns are found by their header, in any order, and unknown ones are
    ignored; a missing column or an unreadable value is an error. Empty fields
    are NULL and quoted empty ones empty strings. Quoted fields may span
    lines, so one file is one task: export large tables as several files.
    """
    table = (
        read_options(spark.read)
        # Files whose header differs from the first one's are refused, not misread.
        .option("enforceSchema", "false")
        .csv(path)
    )
    return table.select(*[_parsed(f) for f in RAW_SCHEMAS[name].fields])
