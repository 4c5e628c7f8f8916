"""Batch decisions against a sequential brute force, and resumable loads."""

import random

from pyspark.sql import functions as F

from martlet.operators.warehouse import decide_batches
from martlet.plans.loading import APPENDED, LEDGER, Namespace, load_batches, rows_of_batches
from martlet.schemas import FACT_INCIDENTS
from martlet.session import work_dir


def brute_force(rows, preloaded=()):
    """rows: (batch, key, fault). Apply batches in order; return {batch: (rows_in, bad, accepted)}."""
    loaded = set(preloaded)
    out = {}
    for b in sorted({r[0] for r in rows}):
        mine = [r for r in rows if r[0] == b]
        counts = {}
        for _, k, _ in mine:
            counts[k] = counts.get(k, 0) + 1
        bad = sum(1 for _, k, f in mine if f or k is None or counts[k] > 1 or k in loaded)
        accepted = bad == 0
        if accepted:
            loaded.update(k for _, k, _ in mine)
        out[b] = (len(mine), bad, accepted)
    return out


def run(spark, rows, preloaded=None):
    df = spark.createDataFrame(rows, "batch_id int, k bigint, _fault boolean")
    pre = spark.createDataFrame([(p,) for p in preloaded], "k bigint") if preloaded is not None else None
    report, _ = decide_batches(df, "k", "batch_id", loaded_keys=pre)
    return {r.batch_id: (r.rows_in, r.bad_rows, r.accepted) for r in report.collect()}


def test_chain_of_resends(spark):
    # batch 2 repeats a key of 1 (rejected), so 3 may reuse 2's other key and is accepted.
    rows = [(1, 1, False), (1, 2, False), (2, 2, False), (2, 3, False), (3, 3, False), (3, 4, False),
            (4, 4, False), (5, None, False), (6, 7, False), (6, 7, False), (7, 8, True), (8, 8, False)]
    assert run(spark, rows) == brute_force(rows)


def test_preloaded_keys(spark):
    rows = [(1, 10, False), (2, 11, False), (2, 12, False), (3, 12, False)]
    assert run(spark, rows, preloaded=[10]) == brute_force(rows, preloaded=[10])


def test_random_batches_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for b in range(1, 40):
        for _ in range(rng.randint(1, 6)):
            rows.append((b, rng.randint(1, 60), rng.random() < 0.05))
    assert run(spark, rows) == brute_force(rows)


def _incidents(spark, rows):
    return spark.createDataFrame(rows, "incident_id bigint, batch_id int, date_key int, service_id int, "
                                       "team_id int, severity string, duration_minutes bigint, "
                                       "customers_affected bigint, sla_met int")


def test_load_batches_resumes_without_double_apply(spark):
    ns = Namespace(spark, "test_resume", work_dir(spark, "test-resume"))
    ns.create(FACT_INCIDENTS)
    ns.create_ledger()
    parents = {"date_key": spark.createDataFrame([(20240101,)], "k int"),
               "service_id": spark.createDataFrame([(1,)], "k int"),
               "team_id": spark.createDataFrame([(1,)], "k int")}
    first = _incidents(spark, [(1, 1, 20240101, 1, 1, "Sev1", 5, 1, 1), (2, 1, 20240101, 1, 1, "Sev2", 7, 2, 0)])
    load_batches(ns, FACT_INCIDENTS, first, parents)
    more = first.unionByName(_incidents(spark, [
        (3, 2, 20240101, 1, 1, "Sev1", 5, 1, 1),          # good
        (1, 3, 20240101, 1, 1, "Sev1", 5, 1, 1),          # already loaded
        (4, 4, 20240102, 1, 1, "Sev1", 5, 1, 1),          # not a calendar day
        (5, 5, 20240101, 1, 1, "Sev1", 3_000_000_000, 1, 1)]))  # minutes out of range
    report = {r.batch_id: (r.rows_in, r.bad_rows, r.accepted)
              for r in load_batches(ns, FACT_INCIDENTS, more, parents).collect()}
    assert report == {1: (2, 0, True), 2: (1, 0, True), 3: (1, 1, False), 4: (1, 1, False), 5: (1, 1, False)}
    load_batches(ns, FACT_INCIDENTS, more, parents)  # a rerun changes nothing
    assert ns.table("fact_incidents").count() == 3
    assert ns.table(LEDGER).count() == 5
    assert dict(ns.table("fact_incidents").groupBy().agg(F.max("duration_minutes")).first().asDict()) \
        == {"max(duration_minutes)": 7}


def test_load_completes_a_stopped_run(spark):
    ns = Namespace(spark, "test_stopped", work_dir(spark, "test-stopped"))
    ns.create(FACT_INCIDENTS)
    ns.create_ledger()
    parents = {"date_key": spark.createDataFrame([(20240101,)], "k int"),
               "service_id": spark.createDataFrame([(1,)], "k int"),
               "team_id": spark.createDataFrame([(1,)], "k int")}
    raw = _incidents(spark, [(1, 1, 20240101, 1, 1, "Sev1", 5, 1, 1)])
    # A run that stopped after recording its decision but before appending the rows.
    ns.append(spark.createDataFrame([("fact_incidents", 1, 1, 0, True)],
                                    "table_name string, batch_id int, rows_in bigint, bad_rows bigint, "
                                    "accepted boolean"), LEDGER)
    load_batches(ns, FACT_INCIDENTS, raw, parents)
    assert ns.table("fact_incidents").count() == 1
    assert ns.table(LEDGER).count() == 1
    # A row that turns up after its batch was decided stays out.
    late = raw.unionByName(_incidents(spark, [(2, 1, 20240101, 99, 1, "Sev1", 5, 1, 1)]))
    load_batches(ns, FACT_INCIDENTS, late, parents)
    assert ns.table("fact_incidents").count() == 1


def test_appended_batch_without_its_note_is_not_appended_again(spark):
    ns = Namespace(spark, "test_unnoted", work_dir(spark, "test-unnoted"))
    ns.create(FACT_INCIDENTS)
    ns.create_ledger()
    parents = {c: spark.createDataFrame([(k,)], "k int") for c, k in (("date_key", 20240101), ("service_id", 1), ("team_id", 1))}
    raw = _incidents(spark, [(n, n, 20240101, 1, 1, "Sev1", 5, 1, 1) for n in (1, 2)])
    # A run that stopped after appending batch 1 but before noting it.
    ns.append(spark.createDataFrame([("fact_incidents", 1, 1, 0, True)], ns.table(LEDGER).schema), LEDGER)
    ns.append(raw.where("batch_id = 1").withColumn("duration_minutes", F.col("duration_minutes").cast("int")), "fact_incidents")
    load_batches(ns, FACT_INCIDENTS, raw, parents)
    assert sorted(r[0] for r in ns.table("fact_incidents").select("incident_id").collect()) == [1, 2]
    assert sorted(r[0] for r in ns.table(APPENDED).select("batch_id").collect()) == [1, 2]


def test_new_batches_are_read_alone(spark):
    path = work_dir(spark, "test-pruned") + "/rows"
    spark.range(100).selectExpr("id", "cast(id % 10 as int) as batch_id").write.partitionBy("batch_id").parquet(path)
    new = rows_of_batches(spark.read.parquet(path), spark.createDataFrame([(8,), (9,)], "batch_id int"))
    assert new.count() == 20
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "(batch_id#" in plan.split("PartitionFilters: ")[1].split("PushedFilters")[0] and ">= 8" in plan
