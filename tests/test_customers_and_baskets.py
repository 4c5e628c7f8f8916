"""Identity groups, dense keys and basket mining against brute force on made-up rows."""

import itertools
import random

from pyspark.sql import functions as F

from martlet.operators import baskets, customers, ranking


def test_identity_groups_follow_links_transitively(spark):
    # Made-up customer records for the test.
    rows = [
        (1, "Ada Lovelace", "ada@x.example", "GB"),
        (2, "  ADA   lovelace ", None, "GB"),          # name + country link to 1
        (3, "Someone Else", "ADA@X.EXAMPLE ", "FR"),   # e-mail link to 1
        (4, "Someone  else", None, "FR"),              # name + country link to 3
        (5, "Ada Lovelace", None, "US"),               # other country: alone
        (6, "Solo", None, None),
        (7, None, "b@y.example", "DE"), (8, None, "b@y.example", "DE"),
    ]
    df = spark.createDataFrame(rows, "customer_id bigint, customer_name string, email string, country string")
    got = {tuple(r) for r in customers.customer_identity_groups(df).collect()}
    assert got == {(1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 1, 4), (7, 7, 2), (8, 7, 2)}


def test_dense_positions_do_not_depend_on_partitioning(spark):
    ids = list(range(1000, 1300))
    random.Random(1).shuffle(ids)
    for parts in (1, 3, 8):
        df = spark.createDataFrame([(i,) for i in ids], "customer_id bigint").repartition(parts)
        out = ranking.surrogate_keys(df, "customer_key", [F.col("customer_id").asc()], 41, num_partitions=parts)
        got = {r.customer_id: r.customer_key for r in out.collect()}
        assert got == {c: 42 + i for i, c in enumerate(sorted(ids))}


def _items(spark, baskets_):
    rows = [(o, p) for o, ps in enumerate(baskets_) for p in ps]
    rows += [(None, 1), (0, baskets_[0][0])]  # a line without order and a repeated line
    return spark.createDataFrame(rows, "order_id bigint, product_id bigint")


def test_frequent_itemsets_brute_force(spark):
    rng = random.Random(11)
    bs = [sorted(set(rng.sample(range(1, 9), rng.randint(1, 5)))) for _ in range(120)]
    got = {tuple(r.items): r.freq for r in baskets.frequent_itemsets(_items(spark, bs), 0.1).collect()}
    want = {}
    for size in range(1, 9):
        for combo in itertools.combinations(range(1, 9), size):
            f = sum(1 for b in bs if set(combo) <= set(b))
            if f >= 0.1 * len(bs):
                want[combo] = f
    assert got == want


def test_product_pairs_brute_force(spark):
    rng = random.Random(2)
    bs = [sorted(set(rng.sample(range(1, 12), rng.randint(1, 6)))) for _ in range(60)]
    got = {(r.product_a, r.product_b): r.orders_together for r in baskets.product_pairs(_items(spark, bs), 5).collect()}
    want = {}
    for a, b in itertools.combinations(range(1, 12), 2):
        f = sum(1 for x in bs if a in x and b in x)
        if f >= 5:
            want[(a, b)] = f
    assert got == want


def test_heavy_hitters(spark):
    rows = [(i, 1) for i in range(50)] + [(i, 2) for i in range(10)] + [(i, 100 + i) for i in range(940)]
    df = spark.createDataFrame(rows, "order_id bigint, product_id bigint")
    got = {r.product_id: r.est_lines for r in baskets.heavy_hitter_products(df).collect()}
    assert got == {1: 50, 2: 10}


def test_heavy_hitter_threshold_is_exact(spark):
    # 1200 lines: a product on exactly 12 of them sits on the 1% boundary and must be kept.
    rows = [(i, 1) for i in range(12)] + [(i, 2) for i in range(11)] + [(i, 1000 + i) for i in range(1177)]
    df = spark.createDataFrame(rows, "order_id bigint, product_id bigint")
    got = {r.product_id: r.est_lines for r in baskets.heavy_hitter_products(df).collect()}
    assert got == {1: 12}


def _union_find_groups(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for cid, name, email, country in rows:
        parent.setdefault(cid, cid)
        keys = []
        if email is not None:
            keys.append(("e", " ".join(email.split()).lower()))
        if name is not None and country is not None:
            keys.append(("n", country, " ".join(name.split()).lower()))
        for k in keys:
            if k in by_key:
                a, b = find(by_key[k]), find(cid)
                parent[max(a, b)] = min(a, b)
            else:
                by_key[k] = cid
    groups = {}
    for cid, *_ in rows:
        groups.setdefault(find(cid), []).append(cid)
    return {(c, min(m), len(m)) for m in groups.values() if len(m) > 1 for c in m}


def test_identity_groups_long_chain_and_random_links(spark):
    # Made-up records: a 40-record chain; records 2k and 2k+1 share an e-mail,
    # records 2k+1 and 2k+2 share a name and country, plus random links.
    rows = [(1000 - i, f"Chain Person {(i + 1) // 2}", f"user{i // 2}@chain.example", "NL") for i in range(40)]
    rng = random.Random(21)
    for cid in range(1, 120):
        rows.append((cid, rng.choice(["Ann Lee", "ann  lee", "Bo Chen", None]),
                     rng.choice([None, None, "x@a.example", "Y@b.example "]), rng.choice(["DE", "FR", None])))
    df = spark.createDataFrame(rows, "customer_id bigint, customer_name string, email string, country string")
    got = {tuple(r) for r in customers.customer_identity_groups(df).collect()}
    assert got == _union_find_groups(rows)


def test_pairs_of_wide_baskets(spark):
    # Larger sets of these 40 products that recur together number 2^40; pairs number 780.
    got = baskets.product_pairs(_items(spark, [list(range(1, 41))] * 5 + [[1, 2]]), 5).collect()
    assert {(r.product_a, r.product_b): r.orders_together for r in got} == {
        (a, b): 6 if (a, b) == (1, 2) else 5 for a, b in itertools.combinations(range(1, 41), 2)}
