"""Predictive analytics on the commerce star, with Spark MLlib.

* Customer segments: k-means (k-means|| initialisation) over standardised,
  log-scaled activity features, iterated until the centres move less than a
  tolerance.
* Product recommendations: implicit-feedback ALS over (customer, product)
  purchase counts; the factor matrices are distributed and the top-k per
  customer is taken block by block.
* Churn risk: logistic regression trained on activity before a cut-off day,
  labelled by inactivity after it, then applied to activity up to the last
  day.
* Revenue forecast and anomaly flags work on the daily revenue series, one
  row per calendar day, so their models are small whatever the data size.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.dates import day_of_week_monday1
from martlet.operators.orders import latest_versions
from martlet.operators.ranking import surrogate_keys

ACTIVITY_FEATURES = ["orders", "spend", "recency_days", "login_days", "logins", "tenure_days"]


def customer_activity(orders: DataFrame, logins: DataFrame, customers: DataFrame, calendar: DataFrame,
                      as_of: dt.date, lookback_days: int | None = None) -> DataFrame:
    """Per known customer: activity features from orders and logins on or before ``as_of``.

    ``lookback_days`` limits them to as many days up to ``as_of``, so that features of two days compare.
    orders and spend use the latest version of each order; recency_days is
    the days since the last order or login (the calendar length if none);
    login_days counts distinct days with a login; tenure_days counts days
    since the first activity.
    """
    past = calendar.where(F.col("date_value") <= F.lit(as_of))
    if lookback_days is not None:
        past = past.where(F.col("date_value") > F.lit(as_of - dt.timedelta(days=lookback_days)))
    days = F.broadcast(past.select("date_key", "date_value"))
    span = past.count()
    cur = latest_versions(orders, columns=["customer_id", "date_key", "total_amount"]).join(days, "date_key")
    o = cur.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("total_amount"), F.lit(Decimal(0))).cast("double").alias("spend"),
        F.max("date_value").alias("last_order"), F.min("date_value").alias("first_order"))
    l = logins.select("customer_id", "date_key").join(days, "date_key").groupBy("customer_id").agg(
        F.countDistinct("date_value").alias("login_days"), F.count(F.lit(1)).alias("logins"),
        F.max("date_value").alias("last_login"), F.min("date_value").alias("first_login"))
    base = customers.select("customer_id").where(F.col("customer_id").isNotNull()) \
        .join(o, "customer_id", "left").join(l, "customer_id", "left")
    last = F.greatest("last_order", "last_login")
    first = F.least("first_order", "first_login")
    return base.select(
        "customer_id",
        F.coalesce("orders", F.lit(0)).cast("double").alias("orders"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
        F.coalesce(F.datediff(F.lit(as_of), last), F.lit(span)).cast("double").alias("recency_days"),
        F.coalesce("login_days", F.lit(0)).cast("double").alias("login_days"),
        F.coalesce("logins", F.lit(0)).cast("double").alias("logins"),
        F.coalesce(F.datediff(F.lit(as_of), first), F.lit(0)).cast("double").alias("tenure_days"))


def _log_features(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select("*", *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"_l_{c}") for c in cols])


def customer_segments(activity: DataFrame, k: int = 4, max_iter: int = 100, tol: float = 1e-4,
                      seed: int = 7) -> tuple[DataFrame, object]:
    """Assign every customer to one of ``k`` behavioural segments; returns (rows, fitted pipeline).

    Segments are numbered by average spend, 0 the lowest, so labels are
    stable across runs.
    """
    # Each pass of the fit reads the features again, so they are worked out once.
    logged = _log_features(activity, ACTIVITY_FEATURES).checkpoint(eager=True)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_l_{c}" for c in ACTIVITY_FEATURES], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="_cluster", k=k, maxIter=max_iter, tol=tol, seed=seed),
    ])
    model = pipe.fit(logged)
    scored = model.transform(logged)
    order = scored.groupBy("_cluster").agg(F.avg("spend").alias("_avg"))
    w = Window.orderBy("_avg", "_cluster")  # one row per cluster: k rows
    ranks = order.select("_cluster", (F.row_number().over(w) - 1).cast("int").alias("segment"))
    out = scored.join(F.broadcast(ranks), "_cluster").select(
        "customer_id", "segment", *[F.col(c) for c in ACTIVITY_FEATURES])
    return out, model


def purchases(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """(customer_id, product_id, units) over the lines of current orders, known products only."""
    owners = latest_versions(orders, columns=["customer_id"]).where(F.col("customer_id").isNotNull())
    lines = items.where(F.col("order_id").isNotNull() & (F.col("quantity") > 0)) \
        .select("order_id", "product_id", "quantity")
    return (lines.join(owners, "order_id")
            .join(products.select("product_id"), "product_id", "left_semi")
            .groupBy("customer_id", "product_id").agg(F.sum("quantity").cast("double").alias("units")))


def product_recommendations(bought: DataFrame, k: int = 10, rank: int = 16, reg: float = 0.1,
                            alpha: float = 10.0, max_iter: int = 10, seed: int = 7) -> DataFrame:
    """Top ``k`` products per customer from implicit-feedback ALS over purchase counts.

    Ids are mapped to dense integers (ALS needs 32-bit ids) with
    range-partitioned dense keys, never a driver-side dictionary.
    """
    users = surrogate_keys(bought.select("customer_id").distinct(), "_u", [F.col("customer_id").asc()])
    items = surrogate_keys(bought.select("product_id").distinct(), "_i", [F.col("product_id").asc()])
    data = bought.join(users, "customer_id").join(items, "product_id") \
        .select(F.col("_u").cast("int").alias("_u"), F.col("_i").cast("int").alias("_i"),
                F.log1p("units").alias("_r")).checkpoint(eager=True)
    als = ALS(userCol="_u", itemCol="_i", ratingCol="_r", implicitPrefs=True, rank=rank, regParam=reg,
              alpha=alpha, maxIter=max_iter, seed=seed, coldStartStrategy="drop", nonnegative=True)
    model = als.fit(data)
    recs = model.recommendForAllUsers(k).select("_u", F.posexplode("recommendations").alias("_pos", "_rec"))
    return (recs.join(users.select(F.col("_u").cast("int").alias("_u"), "customer_id"), "_u")
            .join(items.select(F.col("_i").cast("int").alias("_i"), "product_id"), F.col("_rec._i") == F.col("_i"))
            .select("customer_id", "product_id", (F.col("_pos") + 1).cast("int").alias("rank"),
                    F.col("_rec.rating").cast("double").alias("score")))


def churn_training_set(orders: DataFrame, logins: DataFrame, customers: DataFrame, calendar: DataFrame,
                       cutoff: dt.date, horizon_days: int, lookback_days: int | None = None) -> DataFrame:
    """Features as of ``cutoff`` and label 1 when a customer active before it is inactive for the horizon."""
    feats = customer_activity(orders, logins, customers, calendar, cutoff, lookback_days) \
        .where((F.col("orders") > 0) | (F.col("logins") > 0))
    end = cutoff + dt.timedelta(days=horizon_days)
    window = F.broadcast(calendar.select("date_key", "date_value")
                         .where((F.col("date_value") > F.lit(cutoff)) & (F.col("date_value") <= F.lit(end))))
    active_after = (latest_versions(orders, columns=["customer_id", "date_key"]).select("customer_id", "date_key")
                    .unionByName(logins.select("customer_id", "date_key"))
                    .join(window, "date_key").select("customer_id").distinct()
                    .withColumn("_active", F.lit(1)))
    return feats.join(active_after, "customer_id", "left") \
        .withColumn("label", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0)).drop("_active")


def churn_model(training: DataFrame, reg: float = 0.01):
    logged = _log_features(training, ACTIVITY_FEATURES).checkpoint(eager=True)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_l_{c}" for c in ACTIVITY_FEATURES], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="label", regParam=reg, maxIter=100),
    ])
    return pipe.fit(logged)


def churn_scores(model, activity: DataFrame) -> DataFrame:
    """Probability of churn per customer from current activity features."""
    scored = model.transform(_log_features(activity, ACTIVITY_FEATURES))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("churn_risk"),
                         *[F.col(c) for c in ACTIVITY_FEATURES])


def daily_series(daily: DataFrame) -> DataFrame:
    """Add day index, weekday (Monday = 1) and month to a (date_value, revenue, orders) series."""
    return daily.select(
        "*", F.datediff("date_value", F.lit("1970-01-01")).cast("double").alias("_t"),
        day_of_week_monday1("date_value").alias("_dow"), F.month("date_value").cast("int").alias("_moy"))


# Weekday (Tuesday..Sunday against Monday) and month (February..December
# against January) indicators; fixed, so any future day can be encoded.
SEASONAL_COLUMNS = [f"_dow{d}" for d in range(2, 8)] + [f"_moy{m}" for m in range(2, 13)]


def _seasonal(df: DataFrame) -> DataFrame:
    cols = [(F.col("_dow") == d).cast("double").alias(f"_dow{d}") for d in range(2, 8)]
    cols += [(F.col("_moy") == m).cast("double").alias(f"_moy{m}") for m in range(2, 13)]
    return df.select("*", *cols)


def revenue_forecast(daily: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast daily revenue for ``horizon`` days after the series ends.

    Linear trend plus weekday and month-of-year effects, fitted by least
    squares on one row per day; the interval is +-1.96 residual standard
    deviations.
    """
    spark = daily.sparkSession
    hist = _seasonal(daily_series(daily.select("date_value", F.col("revenue").cast("double").alias("y")))).checkpoint(eager=True)
    asm = VectorAssembler(inputCols=["_t"] + SEASONAL_COLUMNS, outputCol="_x")
    model = Pipeline(stages=[asm, LinearRegression(featuresCol="_x", labelCol="y", regParam=0.1)]).fit(hist)
    resid = model.transform(hist).select(F.stddev(F.col("y") - F.col("prediction"))).first()[0] or 0.0
    last = hist.agg(F.max("date_value")).first()[0]
    future = spark.range(1, horizon + 1).select(F.date_add(F.lit(last), F.col("id").cast("int")).alias("date_value"))
    pred = model.transform(_seasonal(daily_series(future.withColumn("y", F.lit(0.0)))))
    return pred.select("date_value", F.col("prediction").alias("forecast_revenue"),
                       (F.col("prediction") - 1.96 * resid).alias("lower"),
                       (F.col("prediction") + 1.96 * resid).alias("upper"))


def daily_anomalies(daily: DataFrame, weeks: int = 8, threshold: float = 3.5, min_history: int = 4) -> DataFrame:
    """Flag days whose orders or revenue depart from the same weekday over the previous ``weeks`` weeks.

    The normal value is the trailing median of that weekday and the spread its
    median absolute deviation (scaled to a standard deviation); a day with
    at least ``min_history`` earlier same-weekday days is flagged when either
    robust z-score exceeds ``threshold``. The window runs
    over one row per day, partitioned by weekday.
    """
    s = daily_series(daily.select("date_value", F.col("orders").cast("double").alias("orders"),
                                  F.col("revenue").cast("double").alias("revenue")))
    w = Window.partitionBy("_dow").orderBy("date_value").rowsBetween(-weeks, -1)
    out = s
    for m in ("orders", "revenue"):
        med = F.percentile_approx(F.col(m), 0.5, 10000).over(w)
        out = out.withColumn(f"expected_{m}", med)
        out = out.withColumn("_dev", F.abs(F.col(m) - F.col(f"expected_{m}")))
        mad = F.percentile_approx(F.col("_dev"), 0.5, 10000).over(w)
        out = out.withColumn(f"_mad_{m}", mad)
        spread = F.greatest(F.col(f"_mad_{m}") * 1.4826, F.abs(F.col(f"expected_{m}")) * 0.05, F.lit(1e-9))
        out = out.withColumn(f"{m}_z", (F.col(m) - F.col(f"expected_{m}")) / spread)
    history = F.count(F.lit(1)).over(w)
    flag = (history >= min_history) & (
        (F.abs(F.col("orders_z")) > threshold) | (F.abs(F.col("revenue_z")) > threshold))
    return out.select("date_value", "orders", "revenue", "expected_orders", "expected_revenue", "orders_z",
                      "revenue_z", F.coalesce(flag, F.lit(False)).alias("is_anomaly"))
