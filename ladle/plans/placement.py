"""Driver placement: supply against demand, the coming week's orders, delivery times and incentive effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladle.functions.expressions import MONEY_TOTAL, cents, count_when, hour_slot, norm

MINUTE = 60_000_000


def _hours(start: str, end: Column) -> Column:
    """One element per clock hour from ``start`` to ``end``, both included."""
    return F.explode(F.sequence(F.date_trunc("HOUR", F.col(start)).cast("timestamp_ntz"),
                                F.date_trunc("HOUR", end).cast("timestamp_ntz"), F.expr("INTERVAL 1 HOUR")))


def _span(start: str, end: str):
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))


def zone_supply_gap_hourly(orders: DataFrame, status_logs: DataFrame) -> DataFrame:
    """Per zone and hour of day: orders waiting for acceptance against drivers out on deliveries.

    An order waits until it is first accepted, else until it first ends, else only for the moment it
    is placed. A driver is active from pickup to delivery. Both count in every clock hour they touch.
    """
    placed = orders.where(F.col("order_datetime").isNotNull()).select("order_id", "delivery_zone", "order_datetime")
    events = status_logs.select(F.col("order_id").alias("_order"), norm("status").alias("_s"), F.col("status_datetime").alias("_at")).where(
        F.col("_s").isin("accepted", "completed", "failed", "canceled"))
    waits = (placed.join(events, (F.col("order_id") == F.col("_order")) & (F.col("_at") >= F.col("order_datetime")), "left")
             .groupBy("order_id", "delivery_zone", "order_datetime").agg(
                 F.min(F.when(F.col("_s") == "accepted", F.col("_at"))).alias("_accepted"), F.min("_at").alias("_ended")))
    until = F.coalesce("_accepted", "_ended", "order_datetime")
    waiting = (waits.select("delivery_zone", _hours("order_datetime", until).alias("_hour"))
               .groupBy("delivery_zone", "_hour").agg(F.count("*").alias("_w")).withColumn("_a", F.lit(0).cast("bigint")))
    back = F.when(F.col("delivery_datetime") >= F.col("pickup_datetime"), F.col("delivery_datetime")).otherwise(
        F.col("pickup_datetime"))
    active = (orders.where(F.col("driver_id").isNotNull() & F.col("pickup_datetime").isNotNull())
              .select("delivery_zone", "driver_id", _hours("pickup_datetime", back).alias("_hour")).distinct()
              .groupBy("delivery_zone", "_hour").agg(F.count("*").alias("_a")).withColumn("_w", F.lit(0).cast("bigint")))
    hours = waiting.unionByName(active).groupBy("delivery_zone", "_hour").agg(F.sum("_w").alias("_w"), F.sum("_a").alias("_a"))
    return hours.groupBy("delivery_zone", hour_slot("_hour").alias("hour_slot")).agg(
        F.sum("_w").alias("waiting_orders"), F.sum("_a").alias("active_drivers"),
        count_when(F.col("_w") > F.col("_a")).alias("short_hours"), F.max(F.col("_w") - F.col("_a")).alias("worst_gap"))


def zone_demand_forecast(orders: DataFrame, weeks: int = 8) -> DataFrame:
    """Expected orders per zone, date and hour for the last known week and the one after it.

    A slot is expected to hold the mean of the same weekday and hour over the ``weeks`` weeks before its
    week begins (fewer, if the orders do not reach back so far), so the last known week shows how
    good the coming week's forecast is.
    """
    timed = orders.where(F.col("delivery_zone").isNotNull() & F.col("order_datetime").isNotNull())
    counts = timed.groupBy("delivery_zone", F.to_date("order_datetime").alias("order_date"),
                           hour_slot("order_datetime").alias("hour_slot")).agg(F.count("*").alias("n"))
    last, first = counts.select(F.max("order_date")).scalar(), counts.select(F.min("order_date")).scalar()
    recent = counts.withColumn("_age", F.datediff(last, "order_date")).where(F.col("_age") < 7 * (weeks + 1))
    # A day is history for the last known week if it is 7 or more days old, and for the coming one if it is less than `weeks` old.
    ahead = recent.select("delivery_zone", "hour_slot", "n", "_age", "order_date", F.explode(F.array(F.lit(6), F.lit(-1))).alias("_from"))
    age = F.col("_age") - F.col("_from")
    past = ahead.where((age >= 1) & (age <= 7 * weeks)).select(
        "delivery_zone", "hour_slot", F.expr("date_add(order_date, CAST(7 * ceil((_age - _from) / 7) AS INT))").alias("order_date"), "n")
    sums = past.groupBy("delivery_zone", "order_date", "hour_slot").agg(F.sum("n").alias("_sum"))
    days = (counts.groupBy("delivery_zone").agg(F.lit(1).alias("_one")).withColumn("_last", last).withColumn("_first", first)
            .select("delivery_zone", "_last", "_first", F.explode(F.sequence(F.lit(-6), F.lit(7))).alias("_day")))
    slots = days.select("delivery_zone", "_last", "_first", "_day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h")).select(
        "delivery_zone", F.date_add("_last", F.col("_day")).alias("order_date"),
        F.concat(F.lpad(F.col("_h").cast("string"), 2, "0"), F.lit(":00")).alias("hour_slot"), "_day",
        (F.datediff("_last", "_first") + F.when(F.col("_day") <= 0, -6).otherwise(1)).alias("_known"))
    seen = F.least(F.lit(weeks), F.greatest(F.lit(1), F.ceil(F.col("_known") / 7)))
    return (slots.join(sums, ["delivery_zone", "order_date", "hour_slot"], "left")
            .join(counts, ["delivery_zone", "order_date", "hour_slot"], "left")
            .select("delivery_zone", "order_date", "hour_slot", (F.coalesce("_sum", F.lit(0)) / seen).alias("forecast_orders"),
                    F.when(F.col("_day") <= 0, F.coalesce("n", F.lit(0))).alias("actual_orders")))


USUAL_MINUTES = 40.0


def open_order_eta(landed: DataFrame, orders: DataFrame) -> DataFrame:
    """Estimated minutes from order to delivery for every landing of an order still under way.

    Delivery time grows with distance, so each month has a straight line fitted to all deliveries that arrived
    before it, from running sums; the slope is held back while deliveries are few. Without a distance the
    mean counts. ``USUAL_MINUTES`` stands in if no earlier delivery has usable times; without any
    earlier delivery the estimate is NULL.
    """
    rows = landed.select("order_id", "order_datetime", "delivery_datetime", "order_status", "delivery_distance_km",
                         "ingested_at").distinct().withColumn("_month", F.trunc(F.to_date("ingested_at"), "month"))
    minutes = F.when(_span("order_datetime", "delivery_datetime") >= 0, _span("order_datetime", "delivery_datetime") / MINUTE)
    x, y = F.col("delivery_distance_km"), F.col("_y")
    both = x.isNotNull() & y.isNotNull() & ~F.isnan(x)
    done = rows.where(F.col("delivery_datetime").isNotNull()).withColumn("_y", minutes)
    names = {"n": F.lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y}
    monthly = done.groupBy("_month").agg(
        F.count("*").alias("delivered"), F.count("_y").alias("timed"), F.sum("_y").alias("total"),
        *[F.sum(F.when(both, c).cast("double")).alias(name) for name, c in names.items()])
    open_rows = rows.where(F.col("order_status").isNull() & F.col("delivery_datetime").isNull())
    # One row per calendar month on each side.
    past = monthly.withColumnRenamed("_month", "_past")
    sums = (open_rows.select("_month").distinct().join(past, F.col("_past") < F.col("_month")).groupBy("_month")
            .agg(*[F.sum(c).alias(c) for c in ("delivered", "timed", "total", *names)]))
    slope = (F.col("xy") - F.col("x") * F.col("y") / F.col("n")) / (F.col("xx") - F.col("x") * F.col("x") / F.col("n") + 50.0)
    line = sums.select("_month", F.coalesce(F.try_divide("total", "timed"), F.lit(USUAL_MINUTES)).alias("_mean"),
                       slope.alias("_slope"), (F.col("x") / F.col("n")).alias("_x"), (F.col("y") / F.col("n")).alias("_y"))
    fitted = F.col("_y") + F.col("_slope") * (x - F.col("_x"))
    actual = orders.select("order_id", minutes.alias("actual_minutes"))
    return open_rows.join(line, "_month", "left").join(actual, "order_id", "left").select(
        "order_id", "ingested_at", F.when(F.col("_mean").isNotNull(), F.greatest(F.coalesce(fitted, "_mean"), F.lit(1.0)))
        .alias("predicted_minutes"), "actual_minutes")


def incentive_driver_lift(incentives: DataFrame, orders: DataFrame) -> DataFrame:
    """Each program's drivers on its days against the same drivers on days without any incentive.

    Only drivers with both kinds of days count. Figures are taken per driver first and then
    averaged, so busy drivers weigh no more than others.
    """
    day = ["driver_id", "_day"]
    span = _span("order_datetime", "delivery_datetime")
    done = norm("order_status") == "completed"
    timed = F.when(done & (span >= 0), span)
    days = (orders.where(F.col("driver_id").isNotNull() & F.col("order_datetime").isNotNull())
            .groupBy("driver_id", F.to_date("order_datetime").alias("_day"))
            .agg(count_when(done).alias("_done"), F.sum(timed).alias("_micros"), F.count(timed).alias("_timed")))
    logs = incentives.select("log_id", "driver_id", "incentive_program", F.col("applied_date").alias("_day"), "bonus_amount").distinct()
    paid = logs.groupBy("incentive_program", *day).agg(F.sum(cents("bonus_amount")).alias("_bonus"))

    def per_driver(df, keys, end):
        return df.groupBy(*keys).agg(
            F.count("*").alias(f"days_{end}"), (F.sum("_done") / F.count("*")).alias(f"completed_{end}"),
            (F.sum("_micros") / F.nullif(F.sum("_timed"), F.lit(0)) / MINUTE).alias(f"minutes_{end}"),
            *([F.sum("_bonus").alias("_bonus")] if end == "program" else []))
    program = per_driver(paid.join(days, day), ["incentive_program", "driver_id"], "program")
    plain = per_driver(days.join(paid, day, "left_anti"), ["driver_id"], "plain")
    both = F.col("minutes_program").isNotNull() & F.col("minutes_plain").isNotNull()
    found = program.join(plain, "driver_id").groupBy("incentive_program").agg(
        F.count("*").alias("drivers"), F.sum("days_program").alias("program_days"),
        F.avg("completed_program").alias("completed_program"), F.avg("completed_plain").alias("completed_plain"),
        F.avg(F.when(both, F.col("minutes_program"))).alias("minutes_program"),
        F.avg(F.when(both, F.col("minutes_plain"))).alias("minutes_plain"), F.sum("_bonus").alias("_bonus"))
    return logs.select("incentive_program").distinct().join(found, "incentive_program", "left").select(
        "incentive_program", F.coalesce("drivers", F.lit(0)).alias("drivers"),
        F.coalesce("program_days", F.lit(0)).alias("program_days"), "completed_program", "completed_plain",
        "minutes_program", "minutes_plain", F.coalesce("_bonus", F.lit(0)).cast(MONEY_TOTAL).alias("bonus_total"))
