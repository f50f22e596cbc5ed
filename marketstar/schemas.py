"""Table schemas of the staging area, the warehouse and the landing zone.

Staging keeps every payload as text, exactly as the feeds delivered it; the
warehouse types it. Row ids are 64-bit. Stored facts also carry the partition
column ``month_key`` (yyyymm).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(10, 2)
VALUE = DecimalType(15, 4)
CHANGE = DecimalType(8, 4)
SENTIMENT = DecimalType(3, 2)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


RAW_STOCK_PRICES = _schema(
    ("id", LongType(), False),
    ("symbol", StringType(), False),
    ("trade_date", StringType(), False),
    ("open_price", StringType(), True),
    ("high_price", StringType(), True),
    ("low_price", StringType(), True),
    ("close_price", StringType(), True),
    ("volume", StringType(), True),
    ("created_at", TimestampNTZType(), True),
)

RAW_NEWS_ARTICLES = _schema(
    ("id", LongType(), False),
    ("symbol_searched", StringType(), False),
    ("title", StringType(), False),
    ("description", StringType(), True),
    ("url", StringType(), False),
    ("source_name", StringType(), True),
    ("published_at", StringType(), True),
    ("created_at", TimestampNTZType(), True),
)

RAW_ECON_DATA = _schema(
    ("id", LongType(), False),
    ("series_id", StringType(), False),
    ("series_date", StringType(), False),
    ("series_value", StringType(), True),
    ("series_name", StringType(), True),
    ("created_at", TimestampNTZType(), True),
)

RESPONSES = _schema(
    ("response_id", LongType(), True),
    ("feed", StringType(), True),
    ("request_key", StringType(), True),
    ("request_seq", IntegerType(), True),
    ("http_status", IntegerType(), True),
    ("fetched_at", TimestampNTZType(), True),
    ("body", StringType(), True),
)

REQUEST_LOG = _schema(
    ("request_id", LongType(), True),
    ("endpoint", StringType(), True),
    ("http_status", IntegerType(), True),
    ("elapsed_ms", DoubleType(), True),
    ("requested_at", TimestampNTZType(), True),
)

DIM_DATE = _schema(
    ("date_key", IntegerType(), False),
    ("full_date", DateType(), False),
    ("day_name", StringType(), True),
    ("month_name", StringType(), True),
    ("month_num", IntegerType(), True),
    ("quarter", IntegerType(), True),
    ("year", IntegerType(), True),
    ("is_weekend", BooleanType(), True),
    ("is_holiday", BooleanType(), True),
)

DIM_SECURITY = _schema(
    ("security_key", IntegerType(), False),
    ("symbol", StringType(), False),
    ("company_name", StringType(), True),
    ("sector", StringType(), True),
    ("industry", StringType(), True),
    ("market_cap", LongType(), True),
    ("created_at", TimestampNTZType(), True),
)

DIM_ECONOMIC_INDICATOR = _schema(
    ("indicator_key", IntegerType(), False),
    ("series_id", StringType(), False),
    ("indicator_name", StringType(), True),
    ("description", StringType(), True),
    ("units", StringType(), True),
    ("frequency", StringType(), True),
)

FACT_PRICES = _schema(
    ("id", LongType(), True),
    ("date_key", IntegerType(), False),
    ("security_key", IntegerType(), False),
    ("symbol", StringType(), True),
    ("open_price", PRICE, True),
    ("high_price", PRICE, True),
    ("low_price", PRICE, True),
    ("close_price", PRICE, True),
    ("volume", LongType(), True),
    ("adjusted_close", PRICE, True),
    ("created_at", TimestampNTZType(), True),
    ("month_key", IntegerType(), True),
)

FACT_NEWS = _schema(
    ("article_id", StringType(), False),
    ("date_key", IntegerType(), False),
    ("security_key", IntegerType(), False),
    ("symbol", StringType(), True),
    ("title", StringType(), False),
    ("description", StringType(), True),
    ("url", StringType(), False),
    ("source_name", StringType(), True),
    ("sentiment_score", SENTIMENT, True),
    ("created_at", TimestampNTZType(), True),
    ("staged_id", LongType(), True),
    ("month_key", IntegerType(), True),
)

FACT_ECONOMICS = _schema(
    ("id", LongType(), True),
    ("date_key", IntegerType(), False),
    ("indicator_key", IntegerType(), False),
    ("series_id", StringType(), True),
    ("value", VALUE, True),
    ("change_percent", CHANGE, True),
    ("created_at", TimestampNTZType(), True),
    ("month_key", IntegerType(), True),
)

#: Staged rows that contradict the version a load kept, beside the warehouse.
CONFLICTS = _schema(
    ("table_name", StringType(), True),
    ("id", LongType(), True),
    ("kept_id", LongType(), True),
    ("quarantined_at", TimestampNTZType(), True),
)

#: Warehouse tables in write order: dimensions before facts.
WAREHOUSE = {
    "dim_date": DIM_DATE,
    "dim_security": DIM_SECURITY,
    "dim_economic_indicator": DIM_ECONOMIC_INDICATOR,
    "fact_prices": FACT_PRICES,
    "fact_news": FACT_NEWS,
    "fact_economics": FACT_ECONOMICS,
}

STAGING = {
    "raw_stock_prices": RAW_STOCK_PRICES,
    "raw_news_articles": RAW_NEWS_ARTICLES,
    "raw_econ_data": RAW_ECON_DATA,
}

LANDING = {
    "responses": RESPONSES,
    "request_log": REQUEST_LOG,
}

#: Fact tables and their partition column.
PARTITIONED = {"fact_prices": "month_key", "fact_news": "month_key", "fact_economics": "month_key"}


def relaxed(schema: StructType) -> StructType:
    """The same schema with every field nullable, as Parquet readers report it."""
    return StructType([StructField(f.name, f.dataType, True) for f in schema.fields])
