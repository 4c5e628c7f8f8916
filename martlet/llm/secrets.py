"""Secret scanning with a trigram index.

Each rule's regular expression yields a Boolean query over trigrams that any
match must contain. Every batch of documents gets an inverted index from those
trigrams to its texts; intersecting and uniting postings leaves the few texts
on which a rule has to run. A rule without mandatory trigrams runs on all.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache, reduce
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from martlet.llm.common import map_texts, with_text


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, leftmost first and without overlap, whose ``group`` has ``shortest`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Runs of hexadecimal digits; the minimum stands in the pattern, as most words begin with a shorter run.
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"[a-z]{2,10}://[^\s/:@]+:[^\s/:@]+@"),
)

# Strings that a part of a pattern may stand for, at most; beyond it, the part counts as unknown.
MOST_STRINGS = 64

SPANS = StructField("spans", ArrayType(StructType([
    StructField("start", IntegerType()), StructField("order", IntegerType()),
    StructField("end", IntegerType()), StructField("kind", StringType())]), False), False)


def _strings(node: tuple) -> set[str] | None:
    """All strings that a part of a parsed pattern matches, or None if they are too many to list."""
    kind, arg = node
    if kind is op.LITERAL:
        return {chr(arg).lower()}
    if kind is op.IN and all(k is op.LITERAL for k, _ in arg):
        return {chr(c).lower() for _, c in arg}
    if kind is op.SUBPATTERN:
        return _joined(arg[-1])
    if kind is op.BRANCH:
        found = [_joined(branch) for branch in arg[1]]
        return None if None in found else set().union(*found)
    if kind is op.MAX_REPEAT and arg[:2] == (0, 1):
        found = _joined(arg[2])
        return None if found is None else found | {""}
    return None


def _joined(nodes: Iterable[tuple]) -> set[str] | None:
    out = {""}
    for node in nodes:
        ends = _strings(node)
        if ends is None or len(out) * len(ends) > MOST_STRINGS:
            return None
        out = {a + b for a in out for b in ends}
    return out


def trigram_query(rule: Rule) -> list[list[frozenset[str]]]:
    """What every match contains, in lower case: all clauses, of each any alternative, of that all trigrams."""
    clauses, runs = [], {""}

    def close() -> None:
        if min(map(len, runs)) >= 3:
            clauses.append([frozenset(r[i:i + 3] for i in range(len(r) - 2)) for r in sorted(runs)])

    for node in _parser.parse(rule.pattern):
        ends = _strings(node)
        if ends is None or len(runs) * len(ends) > MOST_STRINGS:
            close()
            runs = {""} if ends is None else ends
        else:
            runs = {a + b for a in runs for b in ends}
    close()
    return clauses


class BatchIndex:
    """Postings of the wanted trigrams over one batch of texts, in ASCII lower case."""

    def __init__(self, texts: pa.Array, wanted: np.ndarray):
        raw = [t.encode() for t in texts.to_pylist()]
        ends = np.cumsum([0, *(len(t) + 2 for t in raw)])
        data = np.frombuffer(b"\0\0".join([*raw, b""]).lower(), np.uint8).astype(np.uint32)  # no trigram spans two texts
        codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:] if len(data) > 2 else data[:0]
        at = np.flatnonzero(wanted[codes])
        pairs = np.unique(codes[at].astype(np.int64) << 32 | np.searchsorted(ends, at, "right") - 1)
        keys, starts = np.unique(pairs >> 32, return_index=True)
        self.postings = dict(zip(keys.tolist(), np.split(pairs & 0xFFFFFFFF, starts[1:])))
        self.all = np.arange(len(texts))

    def candidates(self, query: list[list[frozenset[str]]]) -> np.ndarray:
        none = self.all[:0]
        both = lambda found: reduce(np.intersect1d, found, self.all)
        return both([reduce(np.union1d, [both([self.postings.get(code(t), none) for t in a]) for a in clause])
                     for clause in query])


def code(trigram: str) -> int:
    return int.from_bytes(trigram.encode(), "big")


@lru_cache(maxsize=4)
def marked(trigrams: frozenset[str]) -> np.ndarray:
    """Whether each possible trigram of bytes is among the given ones."""
    table = np.zeros(1 << 24, bool)
    table[[code(t) for t in trigrams]] = True
    return table


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``spans``: each secret's start, end (exclusive, in code points) and kind, by start, then by order of the rules.

    Null and empty texts have none. Repeated rows are scanned each, and other
    columns pass through, except one named ``spans``, which is replaced.
    """
    queries = [trigram_query(r) for r in rules]
    # Trigrams outside ASCII take more than three bytes; a clause that needs one is left out.
    queries = [[c for c in q if all(t.isascii() for a in c for t in a)] for q in queries]

    wanted = frozenset(t for q in queries for clause in q for a in clause for t in a)

    def scan(part: pa.RecordBatch) -> list[pa.Array]:
        texts = part.column(part.schema.get_field_index("text"))
        index, plain = BatchIndex(texts, marked(wanted)), texts.to_pylist()
        found: list[list[dict]] = [[] for _ in plain]
        for order, (rule, query) in enumerate(zip(rules, queries)):
            pattern = rule.compiled()
            for i in index.candidates(query).tolist():
                found[i] += [{"start": m.start(), "order": order, "end": m.end(), "kind": rule.kind}
                             for m in pattern.finditer(plain[i]) if len(m[rule.group]) >= rule.shortest]
        ordered = [sorted(f, key=lambda s: (s["start"], s["order"])) for f in found]
        return [pa.array(ordered, pa.list_(pa.struct(
            [("start", pa.int32()), ("order", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])))]

    return map_texts(with_text(docs), [SPANS], scan)


def secret_digests(docs: DataFrame) -> DataFrame:
    """Per document: counts of the three base kinds, a digest of their spans, and all spans as text."""
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return find_secrets(docs.select("doc_id", "text")).select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(listed(of("assign", "access", "hex")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
