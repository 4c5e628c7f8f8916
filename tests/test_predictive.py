"""Predictive jobs: held-out accuracy and injected anomalies on rows the tests build."""

import datetime as dt
import math
import random

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from martlet.functions.dates import build_calendar
from martlet.operators import predictive


def test_segments_settle_and_use_nearest_centre(spark):
    rng = random.Random(4)
    rows = []
    for cid in range(300):
        heavy = cid % 3 == 0
        rows.append((cid, float(rng.randint(20, 40) if heavy else rng.randint(0, 3)),
                     float(rng.uniform(2000, 5000) if heavy else rng.uniform(0, 200)),
                     float(rng.randint(0, 10) if heavy else rng.randint(100, 600)),
                     float(rng.randint(100, 300) if heavy else rng.randint(0, 20)),
                     float(rng.randint(200, 900) if heavy else rng.randint(0, 40)),
                     float(rng.randint(300, 700))))
    activity = spark.createDataFrame(rows, "customer_id bigint, " + ", ".join(
        f"{c} double" for c in predictive.ACTIVITY_FEATURES))
    out, model = predictive.customer_segments(activity, k=2)
    kmeans = model.stages[-1]
    assert kmeans.summary.numIter < 100
    seg = {r.customer_id: r.segment for r in out.collect()}
    assert len(seg) == 300
    assert {seg[c] for c in range(0, 300, 3)} == {1} and {seg[c] for c in range(1, 300, 3)} == {0}
    scaled = model.transform(predictive._log_features(activity, predictive.ACTIVITY_FEATURES))
    centres = [np.array(c) for c in kmeans.clusterCenters()]
    for r in scaled.select("_features", "_cluster").collect():
        d = [float(np.sum((r._features.toArray() - c) ** 2)) for c in centres]
        assert r._cluster == int(np.argmin(d))


def test_recommendations_find_held_out_purchases(spark):
    rng = random.Random(8)
    group_a, group_b = list(range(100, 120)), list(range(200, 220))
    train, held = [], []
    for cid in range(200):
        pool = group_a if cid % 2 == 0 else group_b
        picks = rng.sample(pool, 8)
        train += [(cid, p, float(rng.randint(1, 3))) for p in picks[:6]]
        held += [(cid, p) for p in picks[6:]]
    bought = spark.createDataFrame(train, "customer_id bigint, product_id bigint, units double")
    recs = predictive.product_recommendations(bought, k=10, max_iter=15)
    got = {}
    for r in recs.collect():
        got.setdefault(r.customer_id, set()).add(r.product_id)
    hits = sum(1 for c, p in held if p in got.get(c, set()))
    # Recommendations include repeat purchases. Filling the slots left after
    # the 6 bought products at random from the 34 unbought ones would hit a
    # held-out product (10 - 6) / 34 of the time.
    assert hits / len(held) > 2 * (10 - 6) / 34
    wrong_group = sum(1 for c, ps in got.items() for p in ps if (p >= 200) != (c % 2 == 1))
    assert wrong_group < 0.2 * sum(len(ps) for ps in got.values())


def test_churn_model_ranks_held_out_customers(spark):
    rng = random.Random(12)
    rows = []
    for cid in range(600):
        recency = rng.uniform(0, 300)
        logins = max(0.0, rng.gauss(60 - recency / 6, 8))
        churned = 1.0 if rng.random() < 1 / (1 + math.exp(-(recency - 150) / 30)) else 0.0
        rows.append((cid, float(rng.randint(0, 10)), rng.uniform(0, 900), recency, logins, logins * 1.5,
                     rng.uniform(100, 700), churned))
    df = spark.createDataFrame(rows, "customer_id bigint, " + ", ".join(
        f"{c} double" for c in predictive.ACTIVITY_FEATURES) + ", label double")
    train, test = df.randomSplit([0.7, 0.3], seed=1)
    model = predictive.churn_model(train)
    scored = model.transform(predictive._log_features(test, predictive.ACTIVITY_FEATURES))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc > 0.75
    risks = predictive.churn_scores(model, test.drop("label")).collect()
    assert all(0.0 <= r.churn_risk <= 1.0 for r in risks)


def test_churn_labels_and_features(spark):
    calendar = build_calendar(spark, dt.date(2024, 4, 9), 100)
    at = dt.datetime(2024, 1, 1)
    orders = spark.createDataFrame(
        [(1, 1, 20240210, "open", at), (1, 1, 20240210, "completed", at + dt.timedelta(days=1)), (2, 2, 20240320, "open", at)],
        "order_id bigint, customer_id bigint, date_key int, status string, updated_at timestamp_ntz").withColumn(
            "total_amount", F.lit(5).cast("decimal(18,2)"))
    logins = spark.createDataFrame([(1, 20240105), (2, 20240301), (3, 20240302), (3, 20240401), (4, 20240405)],
                                   "customer_id bigint, date_key int")
    customers = spark.createDataFrame([(i,) for i in range(1, 6)], "customer_id bigint")
    rows = predictive.churn_training_set(orders, logins, customers, calendar, dt.date(2024, 3, 10), 30, 40).collect()
    # Customer 1 logged in before the look-back and never came back; 4 and 5 did nothing up to the cut-off.
    assert {r.customer_id: (r.orders, r.logins, r.label) for r in rows} == {1: (1, 0, 1), 2: (0, 1, 0), 3: (0, 1, 0)}


def _series(spark, days, spike=None):
    start = dt.date(2024, 1, 1)
    rows = []
    for i in range(days):
        d = start + dt.timedelta(days=i)
        weekly = 1.0 + 0.5 * (d.weekday() >= 5)
        orders = 20 * weekly + (i % 3)
        revenue = 1000.0 * weekly + 2.0 * i + (i * 7919 % 13)
        if spike is not None and i == spike:
            revenue *= 5
        rows.append((d, orders, revenue))
    return spark.createDataFrame(rows, "date_value date, orders double, revenue double")


def test_forecast_beats_the_mean_on_a_backtest(spark):
    full = _series(spark, 200)
    cutoff = dt.date(2024, 1, 1) + dt.timedelta(days=172)
    train = full.where(F.col("date_value") < F.lit(cutoff))
    actual = {r.date_value: r.revenue for r in full.where(F.col("date_value") >= F.lit(cutoff)).collect()}
    fc = {r.date_value: r.forecast_revenue for r in predictive.revenue_forecast(train, 28).collect()}
    assert set(fc) == set(actual)
    mean = sum(r.revenue for r in train.collect()) / train.count()
    err = sum(abs(fc[d] - actual[d]) for d in actual)
    naive = sum(abs(mean - actual[d]) for d in actual)
    assert err < 0.5 * naive


def test_anomalies_flag_an_injected_spike(spark):
    flagged = {r.date_value for r in predictive.daily_anomalies(_series(spark, 120, spike=90)).collect()
               if r.is_anomaly}
    assert flagged == {dt.date(2024, 1, 1) + dt.timedelta(days=90)}
