"""Predictive jobs trained with Spark ML on warehouse data.

Both models learn from earlier events whose outcome is known. They score the later
ones, so quality can be measured on data the model did not see, and every event
whose outcome is still open, which has a NULL outcome. Learning and scoring read the
events' features many times, so these are computed once and stored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.functions.expressions import norm
from ladle.operators.keys import HEAVY_ROWS, heavy_keys, running_totals
from ladle.plans.model import Warehouse
from ladle.session import stored

TRAIN_SHARE = 0.8
DAY = 86400


def _classifier(categorical: list[str], numeric: list[str], label: str) -> Pipeline:
    idx = StringIndexer(inputCols=categorical, outputCols=[f"{c}_idx" for c in categorical], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical],
                        outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + numeric,
                          outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01)
    return Pipeline(stages=[idx, enc, vec, lr])


def _time_split(df: DataFrame, ts: str, outcome_days: int = 0):
    """Rows to learn from and rows to score, split at the time quantile ``TRAIN_SHARE``.

    An outcome that takes ``outcome_days`` to show must be known before the split to be learned from. Rows
    without a label are scored, whatever their time.
    """
    secs = F.unix_micros(F.col(ts).cast("timestamp")) / 1_000_000
    cut = df.select(F.percentile_approx(secs, TRAIN_SHARE, 10000).alias("c")).first().c
    return (df.where((secs < cut - outcome_days * DAY) & F.col("label").isNotNull()),
            df.where((secs >= cut) | F.col("label").isNull()))


def _fill(df: DataFrame, cols: list[str]) -> DataFrame:
    """Numeric features with NULLs as 0 plus a NULL indicator per column."""
    for c in cols:
        df = df.withColumn(f"{c}_missing", F.col(c).isNull().cast("double")) \
               .withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    return df


def _score(model: PipelineModel, df: DataFrame, name: str) -> DataFrame:
    return model.transform(df).withColumn(name, vector_to_array("probability")[1])


def late_delivery_features(w: Warehouse) -> DataFrame:
    """Orders with what is known before dispatch; ``label`` is NULL until it is known whether one was late."""
    orders = w["fact_order_transactions"]
    # A restaurant may have several rows that differ; the largest value of each attribute counts.
    rest = w["dim_restaurants"].groupBy("restaurant_id").agg(
        F.max("category").alias("category"),
        F.max("prep_time_min").alias("prep_time_min"),
        F.max("average_rating").alias("restaurant_rating"))
    drivers = w["dim_drivers"].select("driver_sk", "vehicle_type", "driver_rating")
    df = (orders.dropDuplicates(["order_id"])
                .join(rest, "restaurant_id", "left")
                .join(drivers, "driver_sk", "left")
                .select("order_id", "order_datetime", "delivery_zone", "payment_method", "category",
                        "vehicle_type", "delivery_distance_km", "total_amount", "prep_time_min",
                        "restaurant_rating", "driver_rating",
                        F.hour("order_datetime").cast("string").alias("order_hour"),
                        F.dayofweek("order_datetime").cast("string").alias("order_weekday"),
                        F.col("is_late_delivery").cast("double").alias("label")))
    return df.where(F.col("order_datetime").isNotNull())


LATE_CATEGORICAL = ["delivery_zone", "payment_method", "category", "vehicle_type", "order_hour",
                    "order_weekday"]
LATE_NUMERIC = ["delivery_distance_km", "total_amount", "prep_time_min", "restaurant_rating",
                "driver_rating"]


def late_delivery_risk_model(w: Warehouse) -> DataFrame:
    """Train a late-delivery classifier on earlier orders; score the later ones and those under way."""
    df = stored(_fill(late_delivery_features(w), LATE_NUMERIC), "late-delivery-features")
    numeric = LATE_NUMERIC + [f"{c}_missing" for c in LATE_NUMERIC]
    train, held_out = _time_split(df, "order_datetime")
    model = _classifier(LATE_CATEGORICAL, numeric, "label").fit(train)
    scored = _score(model, held_out, "late_risk")
    return scored.select("order_id", "order_datetime", "delivery_zone", "late_risk",
                         (F.col("late_risk") >= 0.5).alias("predicted_late"),
                         F.col("label").cast("boolean").alias("is_late_delivery"))


CONVERSION_WINDOW_DAYS = 7
HISTORY_DAYS = 30


def conversion_features(w: Warehouse, heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """Impressions and clicks, labelled by whether the customer converts within seven days.

    The label is NULL where the data end before those seven days do.

    Per customer, conversions, app sessions and orders form one time-ordered
    series with running counts. Each interaction adds probe rows 30 days before
    and 7 days after it, so "sessions in the previous 30 days" and "a conversion
    in the next 7 days" are differences of running counts. The interaction's own
    row carries its columns through the series, so nothing is joined back. Customers
    with ``heavy_rows`` events or more are cut into slices and spread over many tasks.
    """
    inter = w["fact_campaign_interactions"].dropDuplicates(["interaction_id"]) \
        .where(F.col("customer_id").isNotNull() & F.col("interaction_datetime").isNotNull())
    seg = w["dim_customers"].select("customer_sk", "customer_segment", "signup_date")
    base = (inter.join(seg, "customer_sk", "left")
                 .select("customer_id", "interaction_id", "campaign_id", "interaction_datetime",
                         norm("event_type").alias("event"), "platform", "device_type", "ad_cost",
                         "customer_segment",
                         F.datediff(F.to_date("interaction_datetime"), "signup_date")
                         .alias("tenure_days")))
    own = [c for c in base.columns if c not in ("customer_id", "interaction_id")]

    def point(t, prio, probe=None, conv=0, sess=0, order=0, shift=0):
        secs = F.unix_micros(F.col(t).cast("timestamp")) / 1_000_000
        return F.struct((secs + shift).alias("s"), F.lit(prio).alias("prio"), F.lit(probe).cast("string").alias("probe"),
                        F.lit(conv).alias("conv"), F.lit(sess).alias("sess"), F.lit(order).alias("ord"))

    # At equal times conversions sort first (counted at a probe), sessions and orders last.
    t = "interaction_datetime"
    points = F.when(F.col("event") == "conversion", F.array(point(t, 0, conv=1))).when(
        F.col("event") != "conversion", F.array(point(t, 1, "now"), point(t, 1, "back", shift=-HISTORY_DAYS * DAY),
                                                point(t, 1, "ahead", shift=CONVERSION_WINDOW_DAYS * DAY)))
    asked = base.select("customer_id", "interaction_id", F.struct(*own).alias("row"), F.inline(points)) \
        .withColumn("row", F.when(F.col("probe") == "now", F.col("row")))
    sessions = w["fact_customer_session"].dropDuplicates(["session_id"]) \
        .where(F.col("customer_id").isNotNull() & F.col("session_start").isNotNull()) \
        .select("customer_id", F.inline(F.array(point("session_start", 2, sess=1))))
    orders = w["fact_order_transactions"].dropDuplicates(["order_id"]) \
        .where(F.col("customer_id").isNotNull() & F.col("order_datetime").isNotNull()) \
        .select("customer_id", F.inline(F.array(point("order_datetime", 2, order=1))))
    events = asked.unionByName(sessions, allowMissingColumns=True).unionByName(orders, allowMissingColumns=True)
    landed = [w.raw[name].select("customer_id") for name in ("campaign_interactions", "customer_app_sessions", "order_transactions")]
    run = running_totals(events, "customer_id", ["s", "prio"], {"c_conv": "conv", "c_sess": "sess", "c_ord": "ord"},
                         heavy_keys(landed[0].unionByName(landed[1]).unionByName(landed[2]), "customer_id", heavy_rows),
                         bucket=F.floor(F.col("s") / 3600))

    def at(probe, col):
        return F.max(F.when(F.col("probe") == probe, F.col(col)))
    # A customer's probes already lie in one task, so grouping by customer first moves no rows.
    probes = run.where(F.col("probe").isNotNull()).groupBy("customer_id", "interaction_id").agg(
        F.first("row", ignorenulls=True).alias("row"),
        (at("ahead", "c_conv") - at("now", "c_conv")).alias("_conv_ahead"),
        (at("now", "c_sess") - at("back", "c_sess")).alias("sessions_30d"),
        (at("now", "c_ord") - at("back", "c_ord")).alias("orders_30d"))
    end = w.raw["campaign_interactions"].where("customer_id is not null").agg(F.max("interaction_datetime")).first()[0]
    finished = F.col("interaction_datetime") <= F.lit(end) - F.expr(f"INTERVAL {CONVERSION_WINDOW_DAYS} DAYS")
    return (probes.select("customer_id", "interaction_id", "row.*", "sessions_30d", "orders_30d", "_conv_ahead")
                  .withColumn("label", F.when(finished, (F.col("_conv_ahead") > 0).cast("double")))
                  .drop("_conv_ahead"))


CONVERSION_CATEGORICAL = ["event", "platform", "device_type", "customer_segment"]
CONVERSION_NUMERIC = ["ad_cost", "tenure_days", "sessions_30d", "orders_30d"]


def conversion_propensity_model(w: Warehouse) -> DataFrame:
    """Train a conversion-propensity classifier on earlier interactions; score later ones."""
    df = stored(_fill(conversion_features(w), CONVERSION_NUMERIC), "conversion-features")
    numeric = CONVERSION_NUMERIC + [f"{c}_missing" for c in CONVERSION_NUMERIC]
    train, held_out = _time_split(df, "interaction_datetime", CONVERSION_WINDOW_DAYS)
    model = _classifier(CONVERSION_CATEGORICAL, numeric, "label").fit(train)
    scored = _score(model, held_out, "propensity")
    return scored.select("interaction_id", "customer_id", "campaign_id", "interaction_datetime",
                         "propensity", F.col("label").cast("boolean").alias("converted"))


def held_out_auc(scored: DataFrame, score: str, label: str) -> float:
    """Area under the ROC curve of ``score`` against ``label`` on held-out rows with a known label."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="y",
                                       metricName="areaUnderROC")
    return ev.evaluate(scored.where(F.col(label).isNotNull()).select(F.col(score), F.col(label).cast("double").alias("y")))
