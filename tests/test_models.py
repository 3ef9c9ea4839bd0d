"""Predictive jobs score held-out later rows better than chance, and rows without an outcome too."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ladle import jobs
from ladle.plans.model import Warehouse
from ladle.plans.models import _time_split, conversion_features, held_out_auc


def test_late_delivery_model_beats_chance(spark, small):
    scored = jobs.late_delivery_risk_model(spark, small).cache()
    assert scored.count() > 100
    assert held_out_auc(scored, "late_risk", "is_late_delivery") > 0.6
    open_orders = jobs.fact_order_transactions(spark, small).where("is_late_delivery IS NULL AND order_datetime IS NOT NULL")
    assert scored.where("is_late_delivery IS NULL").count() == open_orders.select("order_id").distinct().count() > 0


def test_conversion_model_beats_chance(spark, small):
    scored = jobs.conversion_propensity_model(spark, small).cache()
    assert scored.count() > 100
    assert held_out_auc(scored, "propensity", "converted") > 0.6
    ends = scored.groupBy(F.col("converted").isNull()).agg(F.min("interaction_datetime"), F.max("interaction_datetime")).collect()
    known, unknown = sorted(ends)
    assert known[2] < unknown[1] and unknown[2] - unknown[1] <= dt.timedelta(days=7)


def test_outcomes_after_the_split_are_not_learned(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(i, start + dt.timedelta(days=i), None if i == 3 else 1.0) for i in range(100)]
    train, scored = _time_split(spark.createDataFrame(rows, "id int, at timestamp_ntz, label double"), "at", 7)
    first = min(r.id for r in scored.where("label IS NOT NULL").collect())
    assert {r.id for r in train.collect()} == set(range(first - 7)) - {3}
    assert {r.id for r in scored.collect()} == {3, *range(first, 100)}


def test_features_are_computed_once(spark, tiny):
    for model in (jobs.late_delivery_risk_model, jobs.conversion_propensity_model):
        files = model(spark, tiny).inputFiles()
        assert files and all("-features-" in f for f in files)  # scores start from stored features, not from the landing


def test_conversion_features_of_heavy_customers(spark, tiny):
    w = Warehouse.from_landing(spark, tiny)
    found = [sorted(map(str, conversion_features(w, rows).collect())) for rows in (10 ** 6, 30)]
    assert found[0] == found[1] and len(found[0]) > 100


def test_conversion_features_count_around_each_interaction(spark):
    w, at = Warehouse(spark, None, "2025-01-01 00:00:00"), dt.datetime(2024, 6, 1)
    # Made-up events of one customer, in days from ``at``; those on a border count only on one side.
    clicks = [(1, 0, "click"), (2, 7, "conversion"), (3, 8, "click"), (4, 20, "click")]
    inter = [(None, i, 1, 5, at + dt.timedelta(days=d), e, "web", "ios", 1.0) for i, d, e in clicks]
    w.use("fact_campaign_interactions", spark.createDataFrame(inter, "customer_sk string, interaction_id bigint, campaign_id int, customer_id int, "
                                                              "interaction_datetime timestamp_ntz, event_type string, platform string, device_type string, ad_cost double"))
    w.use("dim_customers", spark.createDataFrame([], "customer_sk string, customer_segment string, signup_date date"))
    w.use("fact_customer_session", spark.createDataFrame([(i, 5, at + dt.timedelta(days=d)) for i, d in enumerate((-31, -30, -1, 0))],
                                                         "session_id int, customer_id int, session_start timestamp_ntz"))
    w.use("fact_order_transactions", spark.createDataFrame([(1, 5, at + dt.timedelta(days=7))], "order_id int, customer_id int, order_datetime timestamp_ntz"))
    w.raw = {"campaign_interactions": w["fact_campaign_interactions"], "customer_app_sessions": w["fact_customer_session"],
             "order_transactions": w["fact_order_transactions"]}
    found = {r.interaction_id: (r.sessions_30d, r.orders_30d, r.label) for r in conversion_features(w).collect()}
    assert found == {1: (2, 0, 1.0), 3: (2, 1, 0.0), 4: (2, 1, None)}
