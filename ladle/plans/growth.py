"""Campaign credit, win-back and retention of customers, straight from landed orders and interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladle.functions.expressions import MONEY_TOTAL, calendar_days, count_when, month_start, norm
from ladle.operators.temporal import latest_before


def _share(num, den):
    return F.col(num).cast("double") / F.nullif(F.col(den).cast("double"), F.lit(0.0))


def campaign_last_touch_monthly(orders: DataFrame, interactions: DataFrame) -> DataFrame:
    """Orders credited to their customer's last campaign touch, beside each campaign's whole ad spend.

    A touch is a click or conversion at or before the order, however long ago; at equal times the
    greater interaction id wins. Orders without one are credited to no campaign, so every order
    counts once.
    """
    ads = interactions.select("interaction_id", "campaign_id", "customer_id", "interaction_datetime",
                              "event_type", "ad_cost").distinct()
    touches = ads.where(norm("event_type").isin("click", "conversion"))
    credited = latest_before(orders.select("customer_id", "order_datetime", "total_amount"), touches,
                             key="customer_id", ts="order_datetime", past_ts="interaction_datetime",
                             tie="interaction_id", carry=["campaign_id"])
    revenue = credited.groupBy("campaign_id", month_start("order_datetime").alias("report_month")).agg(
        F.count("*").alias("orders"), F.count_distinct("customer_id").alias("customers"),
        F.sum("total_amount").alias("revenue"))
    spend = ads.groupBy("campaign_id", month_start("interaction_datetime").alias("report_month")).agg(
        F.sum("ad_cost").alias("spend"))
    # Spend always has a campaign and a month, so rows without either stay unmatched.
    both = revenue.join(spend, ["campaign_id", "report_month"], "full").select(
        "campaign_id", "report_month",
        F.coalesce("orders", F.lit(0)).alias("orders"), F.coalesce("customers", F.lit(0)).alias("customers"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_TOTAL).alias("attributed_revenue"),
        F.coalesce("spend", F.lit(0.0)).alias("ads_spend"))
    return both.withColumn("return_on_spend", _share("attributed_revenue", "ads_spend"))


def retargeting_return_rate(campaigns: DataFrame, interactions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per retargeting campaign: formerly active customers reached, how many ordered again, and their spend.

    A customer counts as reached from their first interaction with the campaign on.
    """
    chosen = campaigns.where(F.col("campaign_type") == "retargeting").select("campaign_id").distinct()
    reached = (interactions.where(F.col("customer_id").isNotNull()).join(chosen, "campaign_id", "left_semi")
               .groupBy("campaign_id", "customer_id").agg(F.min("interaction_datetime").alias("_t")))
    timed = orders.where(F.col("order_datetime").isNotNull()).select("customer_id", "order_datetime", "total_amount")
    before, after = F.col("order_datetime") < F.col("_t"), F.col("order_datetime") > F.col("_t")
    people = reached.join(timed, "customer_id", "left").groupBy("campaign_id", "customer_id").agg(
        F.max(F.when(before, F.col("order_datetime"))).alias("_last"),
        F.min(F.when(after, F.col("order_datetime"))).alias("_next"),
        count_when(after).alias("_later"), F.sum(F.when(after, F.col("total_amount"))).alias("_spent"))
    active = F.col("_last").isNotNull()
    returned = active & F.col("_next").isNotNull()
    totals = people.groupBy("campaign_id").agg(
        F.count("*").alias("targeted_customers"), count_when(active).alias("active_before"),
        count_when(returned).alias("returned"), count_when(active & (F.col("_later") >= 2)).alias("retained"),
        F.avg(F.when(returned, calendar_days("_last", "_next"))).alias("avg_gap_days"),
        F.sum(F.when(active, F.col("_spent"))).alias("_spent"))

    def number(name):
        return F.coalesce(name, F.lit(0)).alias(name)
    return chosen.join(totals, "campaign_id", "left").select(
        "campaign_id", number("targeted_customers"), number("active_before"), number("returned"), number("retained"),
        _share("returned", "active_before").alias("return_rate"), "avg_gap_days",
        F.coalesce("_spent", F.lit(0)).cast(MONEY_TOTAL).alias("spend_after"))


def customer_retention_cohorts(orders: DataFrame) -> DataFrame:
    """Customers by month of first order: how many still order in each later month, and what they spend.

    Orders shrink to one row per customer and month before anything else, so a customer with very
    many orders costs no more than others.
    """
    months = (orders.where(F.col("customer_id").isNotNull() & F.col("order_datetime").isNotNull())
              .groupBy("customer_id", month_start("order_datetime").alias("_month"))
              .agg(F.count("*").alias("orders"), F.sum("total_amount").alias("revenue")))
    born = months.withColumn("cohort_month", F.min("_month").over(Window.partitionBy("customer_id")))
    found = born.groupBy("cohort_month", "_month").agg(
        F.count("*").alias("active_customers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    # From here on there is one row per pair of calendar months.
    size = found.where(F.col("cohort_month") == F.col("_month")).select(
        "cohort_month", F.col("active_customers").alias("cohort_customers"))
    end = found.select(F.max("_month")).scalar()
    grid = size.withColumn("_end", end).select("cohort_month", "cohort_customers", F.explode(
        F.sequence("cohort_month", "_end", F.expr("INTERVAL 1 MONTH"))).alias("_month"))
    return grid.join(found, ["cohort_month", "_month"], "left").select(
        "cohort_month", F.months_between("_month", "cohort_month").cast("int").alias("months_after"), "cohort_customers",
        F.coalesce("active_customers", F.lit(0)).alias("active_customers"), F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_TOTAL).alias("revenue"),
        (F.coalesce("active_customers", F.lit(0)) / F.col("cohort_customers")).alias("retention_rate"))
