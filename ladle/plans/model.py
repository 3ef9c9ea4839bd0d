"""The warehouse as one lazily built set of DataFrames over a landing folder.

Every table is a property computed on first use from raw tables and the tables
it depends on, so a report builds exactly the part of the warehouse it needs and
Catalyst sees one plan from the Parquet scans to the result. A pipeline run can
replace any table with its stored copy (:meth:`Warehouse.use`) to cut lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladle.functions.expressions import ntz
from ladle.operators.keys import heavy_keys
from ladle.plans import marts, reports, warehouse as wh
from ladle.session import checkpoint_root
from ladle.sources.raw import RawTables

RUN_TS_CONF = "spark.ladle.runTimestamp"


def run_time(spark: SparkSession) -> str:
    """The load timestamp of a run: the session setting ``spark.ladle.runTimestamp``, else the time now in UTC."""
    return spark.conf.get(RUN_TS_CONF, None) or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


class Warehouse:
    """Raw tables, history, dimensions, facts, marts and reports of one run."""

    def __init__(self, spark: SparkSession, raw: RawTables, run_ts: str):
        self.spark = spark
        self.raw = raw
        self.run_ts_text = run_ts
        self.run_ts = ntz(run_ts)
        self._tables: dict[str, DataFrame] = {}
        self._stored: set[str] = set()
        self._heavy: list[DataFrame | None] = []

    @classmethod
    def from_landing(cls, spark: SparkSession, base_dir: str, run_ts: str | None = None):
        return cls(spark, RawTables(spark, base_dir), run_ts or run_time(spark))

    def use(self, name: str, df: DataFrame) -> DataFrame:
        """Serve ``name`` from ``df`` (e.g. the stored table) from now on."""
        self._tables[name] = df
        self._stored.add(name)
        return df

    def heavy_customers(self) -> DataFrame | None:
        """Customers with too many orders to number in one task, counted on the landed rows."""
        if not self._heavy:
            self._heavy.append(heavy_keys(self.raw["order_transactions"], "customer_id"))
        return self._heavy[0]

    def settled(self, name: str) -> DataFrame:
        """A table that one result needs several times: the stored one, or computed once and checkpointed."""
        if name not in self._stored:
            checkpoint_root(self.spark)
            self.use(name, self[name].checkpoint())
        return self[name]

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = getattr(self, f"_build_{name}")()
        return self._tables[name]

    __getitem__ = table

    def publish_views(self, names=None) -> list[str]:
        """Register tables as temporary views so they can be queried with ``spark.sql``.

        A view stores no rows: each query against it runs the table's plan (or
        reads the stored table after :meth:`use`).
        """
        names = list(names or (SNAPSHOTS + DIMENSIONS + FACTS + MARTS + REPORTS))
        for name in names:
            self.table(name).createOrReplaceTempView(name)
        return names

    # history and dimensions
    def _build_snapshot_customers(self):
        return wh.snapshot_customers(self.raw["customers_master"])

    def _build_snapshot_drivers(self):
        return wh.snapshot_drivers(self.raw["drivers_master"])

    def _build_dim_customers(self):
        # Customers grow with the orders, so joins deal them out instead of sending all of them through the driver.
        return wh.dim_customers(self["snapshot_customers"], self.run_ts).hint("merge")

    def _build_dim_drivers(self):
        return wh.dim_drivers(self["snapshot_drivers"], self.run_ts)

    def _build_dim_campaign(self):
        return wh.dim_campaign(self.raw["campaign_master"], self.run_ts)

    def _build_dim_restaurants(self):
        return wh.dim_restaurants(self.raw["restaurants_master"], self.run_ts)

    # facts
    def _build_orders_latest_version(self):
        return wh.orders_latest_version(self.raw["order_transactions"])

    def _build_fact_order_transactions(self):
        return wh.fact_order_transactions(self["orders_latest_version"], self["dim_customers"],
                                          self["dim_drivers"], self.run_ts)

    def _build_fact_order_status(self):
        return wh.fact_order_status(self.raw["order_status_logs"], self.run_ts)

    def _build_fact_ticket_status(self):
        return wh.fact_ticket_status(self.raw["support_ticket_status_logs"], self.run_ts)

    def _build_fact_campaign_interactions(self):
        return wh.fact_campaign_interactions(self.raw["campaign_interactions"],
                                             self["dim_customers"], self.run_ts)

    def _build_fact_customer_session(self):
        return wh.fact_customer_session(self.raw["customer_app_sessions"], self["dim_customers"],
                                        self.run_ts)

    def _build_fact_driver_incentive(self):
        return wh.fact_driver_incentive(self.raw["driver_incentive_logs"], self["dim_drivers"],
                                        self.run_ts)

    def _build_tickets_latest_version(self):
        return wh.tickets_latest_version(self.raw["support_tickets"])

    def _build_fact_support_ticket(self):
        return wh.fact_support_ticket(self["tickets_latest_version"], self["dim_customers"],
                                      self["dim_drivers"], self.run_ts)

    def _build_customer_version_at_order(self):
        return wh.customer_version_at_order(self["orders_latest_version"], self["dim_customers"])

    # marts
    def _build_mart_order_campaign(self):
        return marts.mart_order_campaign(self["fact_order_transactions"], self["dim_customers"],
                                         self["fact_campaign_interactions"],
                                         self["dim_restaurants"], heavy=self.heavy_customers())

    def _build_order_campaign_rows(self):
        return marts.mart_order_campaign(self["fact_order_transactions"], self["dim_customers"],
                                         self["fact_campaign_interactions"],
                                         self["dim_restaurants"], sequences=False)

    def _moc_rows(self) -> DataFrame:
        """Attributed orders for consumers that do not read the order sequences."""
        if "mart_order_campaign" in self._tables:
            return self._tables["mart_order_campaign"]
        return self["order_campaign_rows"]

    def _build_mart_campaign_monthly(self):
        return marts.mart_campaign_monthly(self._moc_rows())

    def _build_mart_retargeting_gap(self):
        return marts.mart_retargeting_gap(self._moc_rows(), self["dim_campaign"])

    def _build_mart_order_driver(self):
        return marts.mart_order_driver(self["fact_order_transactions"], self["fact_order_status"],
                                       self["fact_support_ticket"], self["dim_drivers"])

    def _build_mart_zone_hour(self):
        return marts.mart_zone_hour(self["mart_order_driver"])

    def _build_mart_incentive_detail(self):
        return marts.mart_incentive_detail(self["mart_order_driver"],
                                           self["fact_driver_incentive"])

    def _build_mart_ticket_detail(self):
        return marts.mart_ticket_detail(self["fact_support_ticket"])

    def _build_mart_restaurant_repeat(self):
        return marts.mart_restaurant_repeat(self["fact_order_transactions"])

    # reports
    def _build_report_campaign_effectiveness(self):
        return reports.report_campaign_effectiveness(self["mart_campaign_monthly"],
                                                     self["dim_campaign"])

    def _build_report_customer_acquisition(self):
        return reports.report_customer_acquisition(self["mart_order_campaign"],
                                                   self["fact_customer_session"],
                                                   self["dim_campaign"])

    def _build_report_retargeting_performance(self):
        return reports.report_retargeting_performance(self._moc_rows(),
                                                      self["mart_retargeting_gap"],
                                                      self["dim_campaign"], self["dim_customers"])

    def _build_report_driver_performance(self):
        return reports.report_driver_performance(self["mart_order_driver"])

    def _build_report_zone_heatmap(self):
        return reports.report_zone_heatmap(marts.mart_zone_hour(self["mart_order_driver"],
                                                                sort=False)
                                           if "mart_zone_hour" not in self._tables
                                           else self["mart_zone_hour"])

    def _build_report_incentive_impact(self):
        orders = self.settled("mart_order_driver")  # behind both the program measures and the baselines
        return reports.report_incentive_impact(self["mart_incentive_detail"], orders)

    def _build_report_complaint_summary(self):
        return reports.report_complaint_summary(self["mart_ticket_detail"])

    def _build_report_driver_complaints(self):
        return reports.report_driver_complaints(self["mart_ticket_detail"],
                                                self["fact_order_transactions"],
                                                self["dim_drivers"])

    def _build_report_restaurant_complaints(self):
        return reports.report_restaurant_complaints(self["mart_ticket_detail"],
                                                    self["fact_order_transactions"],
                                                    self["mart_restaurant_repeat"])

    def _build_driver_rating_before_after_complaint(self):
        return reports.driver_rating_before_after_complaint(self["mart_ticket_detail"],
                                                            self["dim_drivers"])


# Tables a full run writes, in dependency order.
SNAPSHOTS = ["snapshot_customers", "snapshot_drivers"]
DIMENSIONS = ["dim_customers", "dim_drivers", "dim_campaign", "dim_restaurants"]
FACTS = ["fact_order_transactions", "fact_order_status", "fact_ticket_status",
         "fact_campaign_interactions", "fact_customer_session", "fact_driver_incentive",
         "fact_support_ticket"]
MARTS = ["mart_order_campaign", "mart_campaign_monthly", "mart_retargeting_gap",
         "mart_order_driver", "mart_zone_hour", "mart_incentive_detail", "mart_ticket_detail",
         "mart_restaurant_repeat"]
REPORTS = ["report_campaign_effectiveness", "report_customer_acquisition",
           "report_retargeting_performance", "report_driver_performance", "report_zone_heatmap",
           "report_incentive_impact", "report_complaint_summary", "report_driver_complaints",
           "report_restaurant_complaints"]
