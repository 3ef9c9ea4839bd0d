"""One scheduled warehouse run: history, dimensions, facts, marts, reports and tests.

Every table is written to a :class:`~ladle.sources.store.TableStore` and read
back, so later steps start from stored data (lineage is cut at each table).

- Snapshots apply each master extract not yet applied, in time order. Only versions still open are
  read and rewritten; closed ones lie in parts of their own.
- Facts take every row landed since they were last written, however old its event, and look up
  again the rows of customers and drivers whose versions changed.
- Every change of a dimension, fact or order mart is stored with the rows it took out and put in. Marts read those
  lists from the last change they have seen, also those of runs that stopped before them:
  ``mart_order_campaign`` recomputes every customer with a changed order, interaction, profile or restaurant,
  ``mart_campaign_monthly`` every month in which such a row stood or stands, ``mart_order_driver`` every order whose order,
  status, ticket or driver rows changed. Other marts and reports are rebuilt if one of their inputs changed.
- Run times only stamp rows. What is new is told by the store's rising commit numbers, so runs with equal or
  earlier times lose nothing.
- A table without changes is not written, so a rerun over unchanged input costs little.
- The quality suite runs last; failures are recorded, not fatal. Duplicate-key and
  business-rule logs, and the staging / quarantine split of landed orders, are written
  per run under ``_logs``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladle.functions.expressions import month_start, ntz
from ladle.operators.history import effective_ranges, scd2_changes, scd2_history
from ladle.operators.incremental import since_high_water
from ladle.plans import marts, model, quality
from ladle.plans import warehouse as wh
from ladle.plans.model import Warehouse
from ladle.session import checkpoint_root
from ladle.sources.raw import RAW_TABLES, RawTables
from ladle.sources.store import CHANGE, LOAD_TIME, TableStore, key_part

# Tables each mart and report is built from; it is built anew only if one of them was written after it.
INPUTS = {
    "mart_order_campaign": ["fact_order_transactions", "fact_campaign_interactions", "dim_customers", "dim_restaurants"],
    "mart_campaign_monthly": ["mart_order_campaign"],
    "mart_retargeting_gap": ["mart_order_campaign", "dim_campaign"],
    "mart_order_driver": ["fact_order_transactions", "fact_order_status", "fact_support_ticket", "dim_drivers"],
    "mart_zone_hour": ["mart_order_driver"],
    "mart_incentive_detail": ["mart_order_driver", "fact_driver_incentive"],
    "mart_ticket_detail": ["fact_support_ticket"],
    "mart_restaurant_repeat": ["fact_order_transactions"],
    "report_campaign_effectiveness": ["mart_campaign_monthly", "dim_campaign"],
    "report_customer_acquisition": ["mart_order_campaign", "fact_customer_session", "dim_campaign"],
    "report_retargeting_performance": ["mart_order_campaign", "mart_retargeting_gap", "dim_campaign", "dim_customers"],
    "report_driver_performance": ["mart_order_driver"],
    "report_zone_heatmap": ["mart_zone_hour"],
    "report_incentive_impact": ["mart_incentive_detail", "mart_order_driver"],
    "report_complaint_summary": ["mart_ticket_detail"],
    "report_driver_complaints": ["mart_ticket_detail", "fact_order_transactions", "dim_drivers"],
    "report_restaurant_complaints": ["mart_ticket_detail", "fact_order_transactions", "mart_restaurant_repeat"],
}


MASTERS = {
    "customers": ("customer_id", "signup_date", wh.CUSTOMER_TRACKED, wh.CUSTOMER_ATTRS),
    "drivers": ("driver_id", "join_date", wh.DRIVER_TRACKED, wh.DRIVER_ATTRS),
}
OPEN = "open"

# The column whose month decides in which part of a fact a row lies.
EVENT_TIMES = {
    "fact_order_transactions": "order_datetime",
    "fact_order_status": "status_datetime",
    "fact_ticket_status": "status_datetime",
    "fact_campaign_interactions": "interaction_datetime",
    "fact_customer_session": "session_start",
    "fact_driver_incentive": "applied_date",
    "fact_support_ticket": "opened_datetime",
}


def _month_part(time: str) -> Column:
    """Parts by month: what changes later is mostly recent."""
    return F.coalesce(F.date_format(time, "yyyy-MM"), F.lit("none"))


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


class DailyRun:
    """A warehouse run over one landing into one store.

    ``raw`` replaces the tables of ``landing_dir``, for example with those landed up to some day.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, store_root: str,
                 run_ts: str | None = None, raw: RawTables | None = None):
        checkpoint_root(spark)
        self.spark = spark
        self.store = TableStore(spark, store_root)
        self.raw = raw or RawTables(spark, landing_dir)
        self.run_ts_text = run_ts or model.run_time(spark)
        self.run_ts = ntz(self.run_ts_text)
        self.wh = Warehouse(spark, self.raw, self.run_ts_text)
        self.written: list[str] = []
        self.news = False  # whether this run found rows that landed since the last one
        self.since: dict[str, str | None] = {}  # event tables read, and the newest arrival known before (None: none)

    # storage helpers
    def _keep(self, name: str, stored: DataFrame) -> DataFrame:
        """Serve ``name`` from its stored rows and count it as a table of this run."""
        self.written.append(name)
        return self.wh.use(name, stored)

    def _part(self, *keys: str) -> Column:
        return key_part(self.spark, keys)

    def _changed(self, consumer: str, wanted: dict[str, str]) -> DataFrame | None:
        """Distinct values of one column (``wanted``: table and column) in all rows changed since ``consumer`` saw them.

        None if one of the tables was written in full since.
        """
        lists = {name: self.store.changes(name, consumer) for name in wanted}
        if any(rows is None for rows in lists.values()):
            return None
        return _union([lists[name].select(F.col(column).alias("changed")) for name, column in wanted.items()]).distinct()

    def _moved(self, consumer: str, dimension: str, key: str) -> DataFrame | None:
        """Keys whose versions changed since ``consumer`` saw them, with the time from which events may meet another one.

        Versions of a key tile time, and a change lists all of them as they were and as they are. So events before the first
        version that differs keep theirs, unless that is the key's first one, which also takes earlier events (``always``).
        None if the dimension was written in full since.
        """
        changes = self.store.changes(dimension, consumer)
        if changes is None:
            return None
        sk = f"{dimension.removeprefix('dim_').removesuffix('s')}_sk"
        start = F.coalesce("effective_start", ntz("0001-01-01 00:00:00")).alias("start")
        ranges = changes.groupBy(key, sk, start, "effective_end").agg(F.sum(CHANGE).alias("n"))
        # A version on both sides can differ only from the earlier of its two ends on.
        same = ranges.groupBy(key, sk, "start").agg(
            F.sum("n").alias("n"), F.min(F.when(F.col("n") != 0, F.col("effective_end"))).alias("end"))
        since = F.when(F.col("n") != 0, F.col("start")).otherwise(F.col("end"))
        return same.groupBy(F.col(key).alias("changed")).agg(F.min(since).alias("since"), F.min("start").alias("first")).where(
            "since is not null").select("changed", "since", (F.col("since") <= F.col("first")).alias("always"))

    # steps
    def snapshots(self) -> None:
        for master, (key, _, tracked, attrs) in MASTERS.items():
            name, extracts = f"snapshot_{master}", self.raw[f"{master}_master"]
            mark = self.store.mark(name)
            times = extracts.select(F.col("extracted_at").cast("string").alias("t")).distinct()
            if mark:
                times = times.where(F.col("t") > F.lit(mark))
            # Extract times are run metadata: a handful of values per year.
            pending = [r.t for r in times.orderBy("t").collect()]
            self.news = self.news or bool(pending)
            closed = F.concat(F.lit("closed-"), F.date_format("valid_to", "yyyyMMddHHmmssSSSSSS"))
            part = F.coalesce(closed, F.concat(F.lit(OPEN), self._part(key)))
            if self.store.read(name) is None:  # all extracts in one pass
                self.store.write(name, scd2_history(extracts, key, tracked, attrs), (pending or [None])[-1], part=part)
                pending = []
            for t in pending:
                still_open = self.store.read(name, lambda p: p.startswith(OPEN))
                changes = scd2_changes(still_open, extracts.where(F.col("extracted_at") == ntz(t)), key, tracked, attrs, ntz(t))
                self.store.replace(name, changes, ["scd_id"], part, mark=t,
                                   old=still_open.join(changes.select("scd_id"), "scd_id", "left_semi"))
            self._keep(name, self.store.read(name))

    def dimensions(self) -> None:
        for master, (key, origin, _, _) in MASTERS.items():
            name, history = f"dim_{master}", f"snapshot_{master}"
            if self.store.is_current(name, [history]):
                self._keep(name, self.store.read(name))
                continue
            versions, changed = self.wh[history], self._changed(name, {history: key})
            if changed is not None:
                changed = changed.withColumnRenamed("changed", key)
                versions = versions.join(changed, key, "left_semi")
            rows = effective_ranges(versions, key, origin, f"{master.removesuffix('s')}_sk").withColumn(LOAD_TIME, self.run_ts)
            self._keep(name, self.store.replace(name, rows, [key], self._part(key), changed, inputs=[history]))
        for name, key in (("dim_campaign", "campaign_id"), ("dim_restaurants", "restaurant_id")):
            now, stored = self.wh[name], self.store.read(name)
            # Rows that left the master go too.
            gone = None if stored is None else stored.select(key).unionByName(now.select(key))
            self._keep(name, self.store.replace(name, now, [key], self._part(key), gone))

    def facts(self, names: Sequence[str] = tuple(model.FACTS)) -> None:
        """Load the named facts (all by default)."""
        dc, dd, ts = self.wh["dim_customers"], self.wh["dim_drivers"], self.run_ts
        both = {"customer_id": "dim_customers", "driver_id": "dim_drivers"}
        customer, driver = {"customer_id": "dim_customers"}, {"driver_id": "dim_drivers"}
        steps = {
            "fact_order_transactions": ("order_transactions", "order_id", both,
                                        lambda src: wh.fact_order_transactions(src, dc, dd, ts), wh.orders_latest_version),
            "fact_order_status": ("order_status_logs", "log_id", {}, lambda src: wh.fact_order_status(src, ts)),
            "fact_ticket_status": ("support_ticket_status_logs", "log_id", {}, lambda src: wh.fact_ticket_status(src, ts)),
            "fact_campaign_interactions": ("campaign_interactions", "interaction_id", customer,
                                           lambda src: wh.fact_campaign_interactions(src, dc, ts)),
            "fact_customer_session": ("customer_app_sessions", "session_id", customer,
                                      lambda src: wh.fact_customer_session(src, dc, ts)),
            "fact_driver_incentive": ("driver_incentive_logs", "log_id", driver, lambda src: wh.fact_driver_incentive(src, dd, ts)),
            "fact_support_ticket": ("support_tickets", "ticket_id", both,
                                    lambda src: wh.fact_support_ticket(src, dc, dd, ts), wh.tickets_latest_version),
        }
        for name in names:
            landing, *how = steps[name]
            self.since[landing] = self._load_fact(name, self.raw[landing], *how)

    def _landed_now(self) -> RawTables | None:
        """The raw tables with only those event rows that came since the last run; None if all did."""
        if not any(self.since.values()):
            return None
        new = RawTables(self.spark, self.raw.base_dir)
        for table in RAW_TABLES:
            rows, mark = self.raw[table], self.since.get(table)
            new.override(table, since_high_water(rows, mark, "ingested_at", strict=True) if mark else rows)
        return new

    def _load_fact(self, name: str, landed: DataFrame, key: str, versions: dict[str, str],
                   build: Callable[[DataFrame], DataFrame],
                   latest: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> str | None:
        """Upsert into a fact what landed since it was last written, however old the event, by ``key``.

        Stored rows of customers and drivers with new or closed versions (``versions``: id column and
        dimension) are looked up again. The filter on arrival reaches the scan, so a key's latest landing is sought
        among new rows only.
        Returns the arrival time after which all news lies, None if there is no such time.
        """
        part, inputs = _month_part(EVENT_TIMES[name]), list(versions.values())
        known, arrived = (self.store.mark(name) or "|").split("|")
        newest = landed.agg(F.count("*"), F.max("ingested_at").cast("string"), F.count(F.when(
            F.col("ingested_at") <= F.lit(arrived or None).cast("timestamp_ntz"), F.lit(1)))).first()
        mark = f"{newest[0]}|{newest[1] or ''}"
        # Rows that came since with an older arrival time show in the count; then the whole landing is compared.
        since = (arrived or None) if known == str(newest[2]) else None
        stored = self.store.read(name)
        if stored is not None and self.store.mark(name) == mark and self.store.is_current(name, inputs):
            self._keep(name, stored)
            return since
        self.news = True
        moved = {column: self._moved(name, dimension, column) for column, dimension in versions.items()}
        if stored is None or None in moved.values():
            rows = build(latest(landed))
            everything = None if stored is None else stored.select(key).unionByName(rows.select(key))
            self._keep(name, self.store.replace(name, rows, [key], part, everything, mark=mark, inputs=inputs))
            return since
        news = since_high_water(landed, since, "ingested_at")
        batch = latest(news)
        if moved:
            source = [c for c in batch.columns if c in stored.columns]
            time = F.col(EVENT_TIMES[name]).cast("timestamp_ntz")
            again = _union([stored.join(ids, (stored[column] == ids["changed"]) & (ids["always"] | (time >= ids["since"])),
                                        "left_semi").select(source) for column, ids in moved.items()])
            batch = batch.unionByName(again.join(news.select(key), key, "left_anti").distinct(), allowMissingColumns=True)
        self._keep(name, self.store.replace(name, build(batch), [key], part, mark=mark, inputs=inputs))
        return since

    def marts(self) -> None:
        self.mart_order_campaign()
        self.mart_campaign_monthly()
        self.mart_order_driver()
        for name in ("mart_retargeting_gap", "mart_zone_hour", "mart_incentive_detail", "mart_ticket_detail",
                     "mart_restaurant_repeat"):
            self._rebuild(name)

    def _rebuild(self, name: str) -> None:
        """Build a table in full, unless it has seen every change of what it is built from."""
        if not self.store.is_current(name, INPUTS[name]):
            self.store.write(name, getattr(self.wh, f"_build_{name}")(), inputs=INPUTS[name])
        self._keep(name, self.store.read(name))

    def _refresh(self, name: str, key: str, changed: Callable[[], DataFrame | None],
                 build: Callable[[DataFrame | None], DataFrame], part: Column | None = None,
                 unit: Sequence[str] | None = None) -> None:
        """Replace the mart's rows of every ``key`` that its inputs' changes touch; build it in full the first time.

        ``changed`` lists those keys, None for all; ``build`` computes the mart's rows of the keys it is given.
        ``part`` and ``unit`` are those of :meth:`TableStore.replace`.
        """
        part = self._part(key) if part is None else part
        if not self.store.is_current(name, INPUTS[name]):
            keys = changed() if self.store.read(name) is not None else None
            if keys is None:
                self.store.write(name, build(None), inputs=INPUTS[name], part=part)
            else:
                keys = keys.checkpoint()
                self.store.replace(name, build(keys), [key], part, keys, inputs=INPUTS[name], unit=unit)
        self._keep(name, self.store.read(name))

    def mart_order_campaign(self) -> None:
        """Recompute the customers with a changed order, interaction, profile or restaurant."""
        name, w = "mart_order_campaign", self.wh
        orders = w["fact_order_transactions"]

        def customers() -> DataFrame | None:
            own = self._changed(name, {"fact_order_transactions": "customer_id", "dim_customers": "customer_id"})
            ordered = self._changed(name, {"fact_campaign_interactions": "order_id"})
            places = self._changed(name, {"dim_restaurants": "restaurant_id"})
            if own is None or ordered is None or places is None:
                return None
            met = [orders.join(rows, orders[column] == rows["changed"], "left_semi").select("customer_id")
                   for column, rows in (("order_id", ordered), ("restaurant_id", places))]
            return _union([own.withColumnRenamed("changed", "customer_id"), *met]).distinct()

        self._refresh(name, "customer_id", customers, lambda some: marts.mart_order_campaign(
            orders if some is None else orders.join(some, "customer_id", "left_semi"), w["dim_customers"],
            w["fact_campaign_interactions"], w["dim_restaurants"], heavy=w.heavy_customers()),
            part=_month_part("order_datetime"), unit=["customer_id", "order_id"])

    def mart_campaign_monthly(self) -> None:
        """Recompute the months in which an attributed order was added, changed or removed."""
        name, rows = "mart_campaign_monthly", self.wh["mart_order_campaign"]
        month = month_start("interaction_datetime")

        def months() -> DataFrame | None:
            changed = self.store.changes("mart_order_campaign", name)
            return changed if changed is None else changed.where("campaign_id is not null").select(month.alias("report_month")).distinct()

        self._refresh(name, "report_month", months, lambda some: marts.mart_campaign_monthly(
            rows if some is None else rows.join(some, month.eqNullSafe(some["report_month"]), "left_semi")))

    def mart_order_driver(self) -> None:
        """Recompute the orders whose order, status, ticket or driver rows changed."""
        name, w = "mart_order_driver", self.wh
        facts = ("fact_order_transactions", "fact_order_status", "fact_support_ticket")

        def orders() -> DataFrame | None:
            own = self._changed(name, {fact: "order_id" for fact in facts})
            drivers = self._changed(name, {"dim_drivers": "driver_sk"})
            if own is None or drivers is None:
                return None
            driven = w[facts[0]].join(drivers, F.col("driver_sk") == F.col("changed"), "left_semi").select("order_id")
            return own.withColumnRenamed("changed", "order_id").unionByName(driven).where("order_id is not null").distinct()

        self._refresh(name, "order_id", orders, lambda some: marts.mart_order_driver(
            *[w[fact] if some is None else w[fact].join(some, "order_id", "left_semi") for fact in facts], w["dim_drivers"]),
            part=_month_part("order_datetime"))

    def reports(self) -> None:
        for name in model.REPORTS:
            self._rebuild(name)

    def tests(self) -> None:
        """Test the warehouse after each load; without one, the last results still stand."""
        name, tested = "warehouse_quality_suite", list(quality.WAREHOUSE_TESTS)
        if not self.store.is_current(name, tested):
            suite = quality.warehouse_quality_suite({t: self.wh[t] for t in tested})
            self.store.write(name, suite.withColumn("run_ts", self.run_ts).coalesce(1), inputs=tested)
        self._keep(name, self.store.read(name))

    def run(self) -> DataFrame:
        """Run every step; return one row per written table with its row count."""
        self.snapshots()
        self.dimensions()
        self.facts()
        self.marts()
        self.reports()
        self.tests()
        if self.news:
            quality.write_quality_logs(self.raw, f"{self.store.root}/_logs",
                                       self.run_ts_text.replace(" ", "T").replace(":", ""),
                                       self.run_ts_text, self._landed_now())
        # One row per written table: run metadata gathered on the driver.
        counts = [(n, self.wh[n].count()) for n in dict.fromkeys(self.written)]
        return self.spark.createDataFrame(counts, "table_name string, row_count bigint")


def order_mart_coverage(mart_order_driver: DataFrame, mart_order_campaign: DataFrame) -> DataFrame:
    """Per order of the order-driver mart: its rows and sums in both order marts, to compare stores or runs."""
    driver = mart_order_driver.groupBy("order_id").agg(
        F.count("*").alias("driver_mart_rows"), F.sum("csat_score").alias("csat_total"))
    campaign = mart_order_campaign.groupBy("order_id").agg(
        F.count("*").alias("campaign_mart_rows"), F.min("customer_order_sequence").alias("first_sequence"),
        F.sum("ad_cost").cast("decimal(20,2)").alias("ad_cost_total"))
    return driver.join(campaign, "order_id", "left").select(
        "order_id", "driver_mart_rows", "csat_total", F.coalesce("campaign_mart_rows", F.lit(0)).alias("campaign_mart_rows"),
        "first_sequence", "ad_cost_total")


def daily_warehouse_run(spark: SparkSession, landing_dir: str, store_root: str,
                        run_ts: str | None = None) -> DataFrame:
    """Run the whole warehouse once into ``store_root``; returns per-table row counts."""
    return DailyRun(spark, landing_dir, store_root, run_ts).run()
