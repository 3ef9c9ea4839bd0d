"""Raw-data and warehouse quality jobs: schema, nulls, keys, rules, freshness and gaps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladle.functions.expressions import cents, norm, ntz
from ladle.operators.keys import one_per_key
from ladle.operators.quality import null_counts, orphans, repeated_values
from ladle.sources.raw import EVENT_TIME_COLUMNS, RAW_SCHEMAS, RAW_TABLES, RawTables

# Columns the warehouse requires to be filled, per raw table.
REQUIRED_COLUMNS = {
    "customers_master": ["customer_id"],
    "drivers_master": ["driver_id"],
    "restaurants_master": ["restaurant_id", "name", "city"],
    "campaign_master": ["campaign_id", "campaign_name", "start_date"],
    "order_transactions": ["order_id", "customer_id", "restaurant_id", "driver_id",
                           "order_datetime", "total_amount"],
    "order_status_logs": ["log_id", "order_id", "status", "status_datetime"],
    "campaign_interactions": ["interaction_id", "campaign_id", "customer_id",
                              "interaction_datetime", "event_type"],
    "customer_app_sessions": ["session_id", "customer_id", "session_start", "session_end"],
    "driver_incentive_logs": ["log_id", "driver_id", "bonus_amount", "applied_date"],
    "support_tickets": ["ticket_id", "customer_id", "opened_datetime", "status"],
    "support_ticket_status_logs": ["log_id", "ticket_id", "status", "status_datetime"],
}

# Foreign keys between raw tables: (child table, column, parent table, column).
RELATIONSHIPS = [
    ("order_transactions", "restaurant_id", "restaurants_master", "restaurant_id"),
    ("order_status_logs", "order_id", "order_transactions", "order_id"),
    ("support_tickets", "order_id", "order_transactions", "order_id"),
    ("support_tickets", "restaurant_id", "restaurants_master", "restaurant_id"),
    ("support_ticket_status_logs", "ticket_id", "support_tickets", "ticket_id"),
    ("campaign_interactions", "campaign_id", "campaign_master", "campaign_id"),
]

# Accepted status values (after lower case and trim) of the status columns.
ORDER_STATUS_VALUES = ["completed", "canceled", "failed"]
ORDER_LOG_STATUS_VALUES = ["created", "accepted", "picked_up", "completed", "failed", "canceled"]
TICKET_LOG_STATUS_VALUES = ["open", "assigned", "resolved", "reopened"]

MASTERS_WITH_EXTRACTS = ("customers_master", "drivers_master")


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _key(table: str) -> str:
    return RAW_SCHEMAS[table].fields[0].name


def raw_schema_validation(raw: RawTables) -> DataFrame:
    """Per raw table and declared column: declared type, row count and NULL count.

    Reading through :class:`RawTables` enforces the declared schema and fails on
    a missing or mistyped column.
    """
    frames = []
    for t in RAW_TABLES:
        schema = RAW_SCHEMAS[t]
        counts = null_counts(raw[t], [f.name for f in schema.fields], {"table_name": t},
                             count_name="null_count", with_rows=True)
        types = raw.spark.createDataFrame(
            [(f.name, f.dataType.simpleString()) for f in schema.fields],
            "column_name string, spark_type string")
        frames.append(counts.join(F.broadcast(types), "column_name")
                            .select("table_name", "column_name", "spark_type", "row_count",
                                    "null_count"))
    return _union(frames)


def null_required_fields(raw: RawTables) -> DataFrame:
    """NULL counts of every required column (zero counts included)."""
    return _union([null_counts(raw[t], cols, {"source_table": t})
                   for t, cols in REQUIRED_COLUMNS.items()])


def orphan_foreign_keys(raw: RawTables) -> DataFrame:
    """Child key values with no parent row, per relationship."""
    return _union([orphans(raw[ct], cc, raw[pt], pc).select(
        F.lit(f"{ct}.{cc}").alias("child_column"), F.col(cc).cast("bigint").alias("key_value"),
        F.col("rows").alias("child_rows")) for ct, cc, pt, pc in RELATIONSHIPS])


def _latest_extract(df: DataFrame) -> DataFrame:
    return df.where(F.col("extracted_at") == df.select(F.max("extracted_at")).scalar())


def duplicate_key_log(raw: RawTables, new: RawTables | None = None) -> DataFrame:
    """Business keys held by two or more rows, with row and distinct-version counts.

    The versions of a key are told apart by a 64-bit hash of all values, so only keys and hashes are shuffled.
    With ``new``, a subset of the rows, only keys that occur there are listed.
    """
    frames = []
    for t in RAW_TABLES:
        df = raw[t]
        if t in MASTERS_WITH_EXTRACTS:
            df = _latest_extract(df)
        k = _key(t)
        # A hash passes over NULLs, so it also takes in which values are missing.
        version = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
        versions = df.where(F.col(k).isNotNull()).groupBy(k, version.alias("_version")).agg(F.count("*").alias("n"))
        repeated = versions.groupBy(k).agg(F.sum("n").alias("duplicate_count"),
                                           F.count("*").alias("distinct_versions")).where(F.col("duplicate_count") > 1)
        if new is not None:
            repeated = repeated.join(new[t].select(k), k, "left_semi")
        frames.append(repeated.select(F.lit(t).alias("source_table"),
                                      F.col(k).cast("bigint").alias("business_key"),
                                      "duplicate_count", "distinct_versions"))
    return _union(frames)


def _rules(df: DataFrame, table: str, rules: dict[str, object]) -> DataFrame:
    k = _key(table)
    flagged = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))
    return (df.select(F.col(k).alias("record_key"), F.explode(flagged).alias("rule"))
              .select(F.lit(table).alias("source_table"), "record_key", "rule"))


def business_rule_errors(raw: RawTables) -> DataFrame:
    """Records breaking basic business rules, one row per table, record key and rule."""
    c = F.col
    checks = {
        "order_transactions": {
            "negative_amount": c("total_amount") < 0,
            "end_before_start": c("delivery_datetime") < c("pickup_datetime"),
            "invalid_status": ~norm("order_status").isin(ORDER_STATUS_VALUES)},
        "order_status_logs": {"invalid_status": ~norm("status").isin(ORDER_LOG_STATUS_VALUES)},
        "campaign_master": {"end_before_start": c("end_date") < c("start_date")},
        "customer_app_sessions": {"end_before_start": c("session_end") < c("session_start")},
        "driver_incentive_logs": {
            "negative_amount": c("bonus_amount") < 0,
            "flag_mismatch": c("bonus_qualified") != (c("actual_deliveries") >= c("delivery_target"))},
        "support_tickets": {
            "end_before_start": c("resolved_datetime") < c("opened_datetime"),
            "negative_amount": c("compensation_amount") < 0,
            "score_out_of_range": (c("csat_score") < 1) | (c("csat_score") > 5)},
        "support_ticket_status_logs": {
            "invalid_status": ~norm("status").isin(TICKET_LOG_STATUS_VALUES)},
    }
    return _union([_rules(raw[t], t, r) for t, r in checks.items()]).distinct()


def quarantine_rules(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Distinct landed order rows with an array of the rules each breaks."""
    c = F.col
    known = restaurants.select("restaurant_id").distinct().withColumn("_known", F.lit(True))
    rows = orders.join(known, "restaurant_id", "left")
    rules = {
        "missing_key": c("customer_id").isNull() | c("restaurant_id").isNull()
        | c("order_datetime").isNull(),
        "negative_amount": c("total_amount") < 0,
        "bad_sequence": (c("pickup_datetime") < c("order_datetime"))
        | (c("delivery_datetime") < c("pickup_datetime")),
        "invalid_status": c("order_status").isNotNull()
        & ~norm("order_status").isin(ORDER_STATUS_VALUES),
        "unknown_restaurant": c("restaurant_id").isNotNull() & c("_known").isNull(),
    }
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(n)) for n, cond in rules.items()]))
    # Copies go last: a filter on the rules then runs before the shuffle.
    return rows.withColumn("broken_rules", broken).drop("_known").distinct()


def quarantine_invalid_orders(raw: RawTables) -> DataFrame:
    """Failing order rows, one per broken rule: the quarantine table."""
    flagged = quarantine_rules(raw["order_transactions"], raw["restaurants_master"])
    return flagged.select("order_id", "ingested_at", F.explode("broken_rules").alias("rule"))


def clean_orders(raw: RawTables) -> DataFrame:
    """Distinct landed order rows that break no rule: the staging table."""
    flagged = quarantine_rules(raw["order_transactions"], raw["restaurants_master"])
    return flagged.where(F.size("broken_rules") == 0).drop("broken_rules")


def _id_columns(table: str) -> list[str]:
    return [f.name for f in RAW_SCHEMAS[table].fields if f.name.endswith("_id")]


def quality_rates(raw: RawTables) -> DataFrame:
    """Per raw table: size, exact repeats, rows with a repeated key, rows missing an id."""
    frames = []
    for t in RAW_TABLES:
        df = raw[t]
        key = [_key(t)] + (["extracted_at"] if t in MASTERS_WITH_EXTRACTS else [])
        ids = _id_columns(t)
        missing = reduce(lambda a, b: a | b, [F.col(i).isNull() for i in ids]) if ids else F.lit(False)
        sizes = (df.withColumn("_missing", missing).groupBy(*df.columns, "_missing")
                   .agg(F.count("*").alias("n"))
                   .agg(F.sum("n").alias("row_count"), F.count("*").alias("distinct_row_count"),
                        F.sum(F.when(F.col("_missing"), F.col("n"))).alias("missing_id_rows")))
        rep = (df.where(F.col(key[0]).isNotNull()).groupBy(*key).agg(F.count("*").alias("n"))
                 .agg(F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("repeated_key_rows")))
        r = rep.select(F.struct("repeated_key_rows")).scalar()
        frames.append(sizes.select(
            F.lit(t).alias("source_table"), F.col("row_count").cast("bigint").alias("row_count"),
            "distinct_row_count",
            F.coalesce(r.getField("repeated_key_rows"), F.lit(0)).cast("bigint")
            .alias("repeated_key_rows"),
            F.coalesce("missing_id_rows", F.lit(0)).cast("bigint").alias("missing_id_rows")))
    out = _union(frames)
    rc = F.col("row_count").cast("double")
    return out.withColumn("duplicate_rate", (F.col("row_count") - F.col("distinct_row_count")) / rc) \
              .withColumn("missing_id_rate", F.col("missing_id_rows") / rc)


def _event_ts(table: str):
    col = F.col(EVENT_TIME_COLUMNS[table])
    return col.cast("timestamp_ntz") if table == "driver_incentive_logs" else col


LATE_SECONDS = 3 * 24 * 3600


def freshness_lag(raw: RawTables) -> DataFrame:
    """Newest event, newest arrival and rows landing more than three days late, per table."""
    frames = []
    for t in EVENT_TIME_COLUMNS:
        df = raw[t].distinct()
        ev = _event_ts(t)
        late = F.timestamp_diff("MICROSECOND", ev, F.col("ingested_at")) > LATE_SECONDS * 1_000_000
        frames.append(df.agg(F.max(ev).alias("max_event_time"),
                             F.max("ingested_at").alias("max_ingested_at"),
                             F.count("*").alias("row_count"),
                             F.count(F.when(late, F.lit(1))).alias("late_rows"))
                        .select(F.lit(t).alias("source_table"), "*"))
    return _union(frames).withColumn("late_rate", F.col("late_rows") / F.col("row_count"))


def missing_load_days(raw: RawTables) -> DataFrame:
    """Calendar days without any event inside each event table's covered range."""
    frames = []
    for t in EVENT_TIME_COLUMNS:
        days = raw[t].select(F.to_date(F.col(EVENT_TIME_COLUMNS[t])).alias("d")) \
                     .where(F.col("d").isNotNull()).distinct()
        span = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).where(F.col("lo").isNotNull())
        calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("d"))
        frames.append(calendar.join(days, "d", "left_anti")
                              .select(F.lit(t).alias("source_table"), F.col("d").alias("missing_date")))
    return _union(frames)


WATCH_DAYS = 28


def abnormal_daily_metrics(raw: RawTables) -> DataFrame:
    """Rows landed and rows repeated per event table and arrival day, marked where they break from the four weeks before.

    A value is abnormal when it lies more than three standard deviations from the mean of the ``WATCH_DAYS`` days
    before. Both sides are compared as whole numbers, squared and scaled by the number of days, so a
    value exactly on the border never depends on rounding.
    """
    frames = []
    for t in EVENT_TIME_COLUMNS:
        copies = raw[t].groupBy(*raw[t].columns).agg(F.count("*").alias("_n"))
        days = copies.groupBy(F.to_date("ingested_at").alias("day")).agg(
            F.sum("_n").alias("rows"), (F.sum("_n") - F.count("*")).alias("repeats"))
        frames.append(days.select(F.lit(t).alias("source_table"), "day", "rows", "repeats"))
    found = _union(frames)  # from here on one row per table and day
    calendar = found.groupBy("source_table").agg(F.min("day").alias("_lo"), F.max("day").alias("_hi")).select(
        "source_table", F.explode(F.sequence("_lo", "_hi")).alias("day"))
    values = calendar.join(found, ["source_table", "day"], "left").select("source_table", "day", F.explode(F.create_map(
        F.lit("rows"), F.coalesce("rows", F.lit(0)), F.lit("repeats"), F.coalesce("repeats", F.lit(0)))).alias("metric", "value"))
    before = Window.partitionBy("source_table", "metric").orderBy("day").rowsBetween(-WATCH_DAYS, -1)
    exact = F.col("value").cast("decimal(15,0)")
    watched = values.select("*", F.count("*").over(before).alias("_days"), F.sum("value").over(before).alias("_sum"),
                            F.sum(exact * exact).over(before).alias("_squares"))
    total = F.col("_sum").cast("decimal(18,0)")
    off = (F.col("value") * WATCH_DAYS - F.col("_sum")).cast("decimal(18,0)")
    full = F.col("_days") == WATCH_DAYS
    return watched.select("source_table", "day", "metric", "value", F.when(full, F.col("_sum") / WATCH_DAYS).alias("expected"),
                          F.when(full, off * off > (F.col("_squares") * WATCH_DAYS - total * total) * 9).alias("abnormal"))


# Warehouse tables checked by the suite, with their business key and raw source.
WAREHOUSE_TESTS = {
    "dim_customers": ("customer_sk", "customers_master"),
    "dim_drivers": ("driver_sk", "drivers_master"),
    "dim_restaurants": ("restaurant_id", "restaurants_master"),
    "dim_campaign": ("campaign_id", "campaign_master"),
    "fact_order_transactions": ("order_id", "order_transactions"),
    "fact_order_status": ("log_id", "order_status_logs"),
    "fact_campaign_interactions": ("interaction_id", "campaign_interactions"),
    "fact_customer_session": ("session_id", "customer_app_sessions"),
    "fact_driver_incentive": ("log_id", "driver_incentive_logs"),
    "fact_support_ticket": ("ticket_id", "support_tickets"),
    "fact_ticket_status": ("log_id", "support_ticket_status_logs"),
}

_WAREHOUSE_OF = {src: tbl for tbl, (_, src) in WAREHOUSE_TESTS.items()}
_EXTRA_NOT_NULL = {"dim_customers": ["customer_sk", "effective_start", "effective_end"],
                   "dim_drivers": ["driver_sk", "effective_start", "effective_end"]}


def warehouse_quality_suite(tables: dict[str, DataFrame]) -> DataFrame:
    """Not-null, unique and relationship tests over the eleven warehouse tables.

    ``tables`` maps warehouse table names to DataFrames (built or stored). One
    row per test with its failing row count; a test passes at zero.
    """
    frames = []
    for tbl, (key, src) in WAREHOUSE_TESTS.items():
        df = tables[tbl]
        cols = REQUIRED_COLUMNS[src] + ["dwh_load_dt"] + _EXTRA_NOT_NULL.get(tbl, [])
        frames.append(null_counts(df, cols, {"table_name": tbl}, count_name="failing_rows")
                      .select("table_name", "column_name", F.lit("not_null").alias("test"),
                              "failing_rows"))
        dup = repeated_values(df, key).agg(F.sum("rows").alias("n"))
        frames.append(dup.select(F.lit(tbl).alias("table_name"), F.lit(key).alias("column_name"),
                                 F.lit("unique").alias("test"),
                                 F.coalesce("n", F.lit(0)).cast("bigint").alias("failing_rows")))
    for ct, cc, pt, pc in RELATIONSHIPS:
        child, parent = _WAREHOUSE_OF[ct], _WAREHOUSE_OF[pt]
        o = orphans(tables[child], cc, tables[parent], pc).agg(F.sum("rows").alias("n"))
        frames.append(o.select(F.lit(child).alias("table_name"), F.lit(cc).alias("column_name"),
                               F.lit("relationships").alias("test"),
                               F.coalesce("n", F.lit(0)).cast("bigint").alias("failing_rows")))
    return _union(frames)


def incentive_qualification_audit(raw: RawTables) -> DataFrame:
    """Recorded qualification against targets, and bonus paid to drivers who missed them."""
    logs = one_per_key(raw["driver_incentive_logs"], ["log_id"])
    rule = F.col("actual_deliveries") >= F.col("delivery_target")
    amount = cents("bonus_amount")
    money = "decimal(20,2)"
    return logs.groupBy("incentive_program").agg(
        F.count("*").alias("logs"),
        F.count(F.when(rule, F.lit(1))).alias("qualified_by_rule"),
        F.count(F.when(F.col("bonus_qualified"), F.lit(1))).alias("flagged_qualified"),
        F.count(F.when(F.col("bonus_qualified") != rule, F.lit(1))).alias("flag_mismatches"),
        F.coalesce(F.sum(amount), F.lit(0)).cast(money).alias("bonus_total"),
        F.coalesce(F.sum(F.when(~rule, amount)), F.lit(0)).cast(money).alias("bonus_to_unqualified"))


def write_quality_logs(raw: RawTables, root: str, run_id: str, detected_at: str, new: RawTables | None = None) -> None:
    """Append this run's duplicate-key and business-rule logs and split the landed orders.

    Each log is a table partitioned by ``run_id``; a run writes only its own
    partition folder, so repeating a run replaces its rows instead of adding
    them twice. Clean order rows go to ``staging_orders`` and failing rows,
    one per broken rule, to ``quarantine_orders``.

    With ``new``, the rows that came since the last run, only those are checked and split; a repeated key is logged
    if one of its rows is new.
    """
    def log(df: DataFrame, name: str) -> None:
        (df.withColumn("detected_at", ntz(detected_at))
           .write.mode("overwrite").parquet(f"{root}/{name}/run_id={run_id}"))

    log(duplicate_key_log(raw, new), "duplicate_key_log")
    new = new or raw
    log(business_rule_errors(new), "business_error_log")
    flagged = quarantine_rules(new["order_transactions"], raw["restaurants_master"])
    log(flagged.where(F.size("broken_rules") == 0).drop("broken_rules"), "staging_orders")
    log(flagged.where(F.size("broken_rules") > 0)
               .select("order_id", "ingested_at", F.explode("broken_rules").alias("rule")),
        "quarantine_orders")
