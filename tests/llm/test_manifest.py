"""The Merkle manifest against a plain version that hashes level by level."""

import hashlib

import pytest
from pyspark.sql import functions as F

from martlet.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root of some leaves, and for each leaf the digests beside its path, from the bottom to the top."""
    beside, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, k in enumerate(at):
            run = k // 16 * 16
            beside[leaf] += "".join(nodes[run:k] + nodes[k + 1:run + 16])
        nodes, at = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)], [k // 16 for k in at]
    return nodes[0], beside


def plain_manifest(rows: list[tuple]) -> dict:
    def leaf(row: tuple) -> str:
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    sources, found = {}, {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        sources.setdefault(row[1], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf(r) for r in sources[s]]) for s in order}
    root, above = plain_tree([trees[s][0] for s in order])
    for s, top in zip(order, above):
        for row, beside in zip(sources[s], trees[s][1]):
            found[row[0], row[1], leaf(row)] = (trees[s][0], root, sha(beside + top))
    return found


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 255, 257, 4096])
def test_places_in_the_log(leaves):
    nodes, levels = [sha(str(i)) for i in range(leaves)], manifest.height(leaves)
    log = manifest.build(nodes, levels)
    assert log[-1] == plain_tree(nodes)[0]
    for level in range(levels + 1):
        assert [log[manifest.place(level, k, leaves, levels)] for k in range(len(nodes))] == nodes
        nodes = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]


def test_proofs_lead_to_the_root(spark):
    rows = [(i, s, "en", n, f"text {i}") for s, count in (("a", 1), ("B", 40), ("é", 17), (None, 16), ("", 3)) for i, n in zip(range(count), range(count))]
    rows += [(None, "B", None, None, None), (None, "B", None, None, ""), (5, "B", "en", 5, "text 5"), (-3, "B", "de", 1, "x" * 300_000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    changed = table.withColumn("leaf", F.lit(0)).withColumn("tree", F.upper("text")).repartition(4)
    found = manifest.proof_checks(changed, manifest.leaf_digest(*[changed[c] for c in manifest.FIELDS[:-1]], changed["tree"])).collect()
    expected = plain_manifest(rows)
    assert len(found) == len(rows)
    assert {(r["subroot"], r["root"], r["proof_sha256"]) for r in found} == set(expected.values())
    by_leaf = {leaf: proof for (_, _, leaf), proof in expected.items()}
    for r in found:
        if r["doc_id"] != 5:
            assert by_leaf[r["leaf"]] == (r["subroot"], r["root"], r["proof_sha256"])
    # Only texts without letters stay the same in upper case.
    assert sum(r["verified"] for r in found) == 2
    assert all(r["verified"] for r in manifest.proof_checks(table).collect())
    assert manifest.proof_checks(table.limit(0)).count() == 0


def test_runs_are_joined_into_larger_trees(spark):
    rows = [(i, "big" if i % 3 else str(i % 300), None, None, None) for i in range(9000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    found = {(r["doc_id"], r["subroot"], r["root"], r["proof_sha256"], r["folded_root"]) for r in manifest.proof_checks(table).collect()}
    assert found == {(i, subroot, root, proof, root) for (i, _, _), (subroot, root, proof) in plain_manifest(rows).items()}
