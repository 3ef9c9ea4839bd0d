"""Reports over a few invented rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ladle.plans import marts, reports

NOON = dt.datetime(2024, 5, 6, 12, 10)


def test_an_order_with_two_tickets_completes_twice(spark):
    """The order-driver mart has a row for each ticket; orders are counted once, completed rows each."""
    rows = [(1, "old town", NOON, "completed", Decimal("20.00"), 7, False)] * 2
    mod = spark.createDataFrame(rows, "order_id bigint, delivery_zone string, order_datetime timestamp_ntz, order_status string, "
                                      "delivery_minute decimal(10,2), driver_id bigint, is_late_delivery boolean")
    row = reports.report_zone_heatmap(marts.mart_zone_hour(mod)).first()
    assert (row.hour_slot, row.total_order_count, row.total_complete_order_count) == ("12:00", 1, 2)
    assert row.percent_complete_rate == Decimal("200.00")


def test_customer_acquisition(spark):
    """Customer 1 orders by campaign 10 on two platforms and once without one; customer 2 orders once."""
    day = dt.timedelta(days=1)
    rows = [(1, 10, "app", NOON, 100, 1, 1, Decimal("10.00"), Decimal("3.00")), (1, 10, "web", NOON + 2 * day, 101, 2, 2, Decimal("20.00"), None),
            (1, None, None, NOON + 6 * day, 102, 3, 3, Decimal("99.00"), None), (2, 10, "app", NOON, 103, 1, None, None, Decimal("1.50"))]
    moc = spark.createDataFrame(rows, "customer_id bigint, campaign_id bigint, platform string, order_datetime timestamp_ntz, order_id bigint, "
                                      "customer_order_sequence bigint, customer_order_sequence_after_validate bigint, total_amount decimal(10,2), ad_cost decimal(10,2)")
    sessions = spark.createDataFrame([(1, NOON - 4 * day), (2, NOON + 3 * day)], "customer_id bigint, session_start timestamp_ntz")
    campaigns = spark.createDataFrame([(10, "email")], "campaign_id bigint, channel string")
    got = {r.platform: tuple(r)[3:] for r in reports.report_customer_acquisition(moc, sessions, campaigns).collect()}
    d = Decimal
    assert got == {  # app: active for 6 and 3 days, first met 4 and 0 days before the first order
        "app": (2, 1, d("10.00"), 2, d("4.50"), d("2.00"), d("4.50"), 1, d("2.25")),
        "web": (0, 0, d("20.00"), 1, d("6.00"), d("4.00"), None, 1, None)}
