"""The eleven raw landing tables, read with their declared schemas.

Every reader checks the file's schema (a footer read, no data scan) against the
declared columns, fails on a missing or incompatibly typed column, casts safe
widenings to the declared type and ignores extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ID = T.LongType()
_TS = T.TimestampNTZType()
_STR = T.StringType()
_DBL = T.DoubleType()
_INT = T.IntegerType()
_DATE = T.DateType()
_BOOL = T.BooleanType()
_MONEY = T.DecimalType(10, 2)


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers_master": _schema(
        ("customer_id", _ID), ("signup_date", _DATE), ("customer_segment", _STR), ("status", _STR),
        ("referral_source", _STR), ("birth_year", _INT), ("gender", _STR), ("preferred_device", _STR),
        ("extracted_at", _TS)),
    "drivers_master": _schema(
        ("driver_id", _ID), ("join_date", _DATE), ("vehicle_type", _STR), ("region", _STR),
        ("active_status", _STR), ("driver_rating", _DBL), ("bonus_tier", _STR), ("extracted_at", _TS)),
    "restaurants_master": _schema(
        ("restaurant_id", _ID), ("name", _STR), ("category", _STR), ("city", _STR),
        ("average_rating", _DBL), ("active_status", _STR), ("prep_time_min", _INT)),
    "campaign_master": _schema(
        ("campaign_id", _ID), ("campaign_name", _STR), ("start_date", _DATE), ("end_date", _DATE),
        ("campaign_type", _STR), ("objective", _STR), ("channel", _STR), ("budget", _DBL),
        ("cost_model", _STR), ("targeting_strategy", _STR), ("is_active", _BOOL)),
    "order_transactions": _schema(
        ("order_id", _ID), ("customer_id", _ID), ("restaurant_id", _ID), ("driver_id", _ID),
        ("order_datetime", _TS), ("pickup_datetime", _TS), ("delivery_datetime", _TS),
        ("order_status", _STR), ("delivery_zone", _STR), ("total_amount", _MONEY),
        ("payment_method", _STR), ("is_late_delivery", _BOOL), ("delivery_distance_km", _DBL),
        ("ingested_at", _TS)),
    "order_status_logs": _schema(
        ("log_id", _ID), ("order_id", _ID), ("status", _STR), ("status_datetime", _TS),
        ("updated_by", _STR), ("ingested_at", _TS)),
    "campaign_interactions": _schema(
        ("interaction_id", _ID), ("campaign_id", _ID), ("customer_id", _ID),
        ("interaction_datetime", _TS), ("event_type", _STR), ("platform", _STR),
        ("device_type", _STR), ("ad_cost", _DBL), ("order_id", _ID), ("is_new_customer", _BOOL),
        ("revenue", _DBL), ("session_id", _ID), ("ingested_at", _TS)),
    "customer_app_sessions": _schema(
        ("session_id", _ID), ("customer_id", _ID), ("session_start", _TS), ("session_end", _TS),
        ("device_type", _STR), ("os_version", _STR), ("app_version", _STR), ("location", _STR),
        ("ingested_at", _TS)),
    "driver_incentive_logs": _schema(
        ("log_id", _ID), ("driver_id", _ID), ("incentive_program", _STR), ("bonus_amount", _DBL),
        ("applied_date", _DATE), ("delivery_target", _INT), ("actual_deliveries", _INT),
        ("bonus_qualified", _BOOL), ("region", _STR), ("ingested_at", _TS)),
    "support_tickets": _schema(
        ("ticket_id", _ID), ("order_id", _ID), ("customer_id", _ID), ("driver_id", _ID),
        ("restaurant_id", _ID), ("issue_type", _STR), ("issue_sub_type", _STR), ("channel", _STR),
        ("opened_datetime", _TS), ("resolved_datetime", _TS), ("status", _STR),
        ("csat_score", _INT), ("compensation_amount", _DBL), ("resolved_by_agent_id", _ID),
        ("ingested_at", _TS)),
    "support_ticket_status_logs": _schema(
        ("log_id", _ID), ("ticket_id", _ID), ("status", _STR), ("status_datetime", _TS),
        ("agent_id", _ID), ("ingested_at", _TS)),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Event tables and the column that dates each row, in the order the tables are listed.
EVENT_TIME_COLUMNS = {
    "order_transactions": "order_datetime",
    "order_status_logs": "status_datetime",
    "campaign_interactions": "interaction_datetime",
    "customer_app_sessions": "session_start",
    "driver_incentive_logs": "applied_date",
    "support_tickets": "opened_datetime",
    "support_ticket_status_logs": "status_datetime",
}

# Widenings accepted from a file: the value keeps its meaning after the cast.
_COMPATIBLE = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType: (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.DecimalType),
    T.StringType: (T.StringType,),
    T.BooleanType: (T.BooleanType,),
    T.DateType: (T.DateType,),
    T.TimestampNTZType: (T.TimestampNTZType,),
}


class SchemaMismatch(ValueError):
    """A raw file lacks a declared column or stores it under an incompatible type."""


def _compatible(declared: T.DataType, found: T.DataType) -> bool:
    if isinstance(declared, T.DecimalType):
        if isinstance(found, T.DecimalType):
            return found.scale == declared.scale and found.precision <= declared.precision
        return isinstance(found, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))
    return isinstance(found, _COMPATIBLE[type(declared)])


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the declared columns of ``df`` in declared order and types."""
    found = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        got = found.get(field.name)
        if got is None:
            raise SchemaMismatch(f"{table}: missing column {field.name}")
        if not _compatible(field.dataType, got.dataType):
            raise SchemaMismatch(
                f"{table}.{field.name}: found {got.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}")
        c = F.col(got.name)
        if got.dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``base_dir`` with its declared schema."""
    return conform(spark.read.parquet(table_path(base_dir, name)), RAW_SCHEMAS[name], name)


class RawTables:
    """Lazy access to the raw tables of one landing folder: ``raw["order_transactions"]``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.base_dir, name)
        return self._cache[name]

    def override(self, name: str, df: DataFrame) -> None:
        """Use ``df`` (already conformed) in place of the file, e.g. for one day's landing."""
        self._cache[name] = conform(df, RAW_SCHEMAS[name], name)
