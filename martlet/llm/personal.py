"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust their score.

Everything is a Spark expression. Texts without a character that a kind needs
are not searched for it. No pattern tries the same stretch again from each of
its characters, and no repetition gives back what it took, so the work grows
with the length of a text, whatever it holds.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.common import let, with_text

# Characters before and after a span in which words count.
CONTEXT = 48
# Spans with a lower score are left out.
LEAST_SCORE = 0.5

# Positions of a text's matches are added up in blocks, so that many matches do not make it slow.
BLOCK = 128

SPAN = "struct<kind:string,start:long,end:long,score:double>"


@dataclass(frozen=True)
class Kind:
    """What one kind of personal data looks like.

    ``hint`` is a pattern that any text with a match must hold. ``score`` counts for a match that ``confirm``
    accepts; one of the ``words`` nearby adds 0.4.
    """
    name: str
    pattern: str
    hint: str
    score: float
    words: str
    confirm: Callable[[Column], Column] | None = None


def run(characters: str, pattern: str) -> str:
    """A pattern that only starts where a run of some characters does, or where the last match ended."""
    return rf"(?:\G|(?<![{characters}])){pattern}"


def luhn(match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def mod_97(match: Column) -> Column:
    """Whether an account number leaves 1, with its first four characters last and letters as 10 to 35."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4)), "(?<=.)(?=.)")
    rest = F.aggregate(turned, F.lit(0), lambda n, c: F.when(c >= "A", n * 100 + F.ascii(c) - 55).otherwise(n * 10 + F.ascii(c) - 48) % 97)
    return F.length(plain).between(15, 34) & (rest == 1)


# Matches of these kinds always count.
BASE = (
    Kind("email", run("A-Za-z0-9._%+-", r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"), "@", 0.9, "mail|contact|write"),
    Kind("ip", run("0-9", r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"), r"[0-9]\.[0-9]", 0.5, "ip|address|host|server",
         lambda m: m.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?(?:\.|\z)){4}")),
    Kind("card", run("0-9", r"[0-9](?:[\x20-]?[0-9])++"), r"[0-9](?:[\x20-]?[0-9]){13}", 0.6, "card|credit|debit|visa|pay", luhn),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.6, "phone|tel|call|mobile|fax",
         lambda m: F.length(F.regexp_replace(m, "[^0-9]", "")).between(10, 15)),
)
# Bank accounts need their checksum; numbers that could be anything need a word that tells.
OTHERS = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
         r"[A-Z]{2}[0-9]{2}[\x20A-Z0-9]", 0.6, "iban|bank|account", mod_97),
    Kind("social_security", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", "[0-9]-[0-9]{2}-[0-9]", 0.3,
         "ssn|social security"),
    Kind("local_phone", r"(?<![(0-9.-]|\+[0-9]{1,3}\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])", r"[0-9]{3}[\x20.-][0-9]{4}", 0.2,
         "phone|tel|call|mobile|fax"),
)


def running_sums(numbers: Column) -> Column:
    """The sum of some numbers up to each of them."""
    total = lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda a, b: a + b)
    block_of = lambda i: F.floor(i / BLOCK).cast("int")

    def sums(values: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), block_of(F.size(values))), lambda k: total(F.slice(values, k * BLOCK + 1, F.lit(BLOCK))))
        before = F.aggregate(blocks, F.array(F.lit(0).cast("long")), lambda found, b: F.concat(found, F.array(F.element_at(found, -1) + b)))
        return let(before, lambda starts: F.transform(values, lambda _, i: F.get(starts, block_of(i)) + total(
            F.slice(values, block_of(i) * BLOCK + 1, i % BLOCK + 1))))

    return let(numbers, sums)


def spans_of(text: Column, kind: Kind, rank: int) -> Column:
    """Where a text has matches of one kind that are confirmed and score enough."""
    found = F.struct(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("matches"), F.split(text, kind.pattern, -1).alias("gaps"))
    words = rf"(?i)(?<![a-z])(?:{kind.words})"

    def spans(f: Column) -> Column:
        widths = F.transform(f["matches"], lambda m, i: (F.length(F.get(f["gaps"], i)) + F.length(m)).cast("long"))

        def span(m: Column, i: Column, ends: Column) -> Column:
            near = F.concat(F.right(F.get(f["gaps"], i), F.lit(CONTEXT)), F.lit("\n"), F.left(F.get(f["gaps"], i + 1), F.lit(CONTEXT)))
            confirmed = F.lit(True) if kind.confirm is None else kind.confirm(m)
            score = F.when(confirmed, F.least(F.lit(1.0), F.lit(kind.score) + F.when(near.rlike(words), 0.4).otherwise(0.0))).otherwise(0.0)
            return F.struct((F.get(ends, i) - F.length(m)).alias("start"), F.lit(rank).alias("rank"), F.get(ends, i).alias("end"),
                            F.lit(kind.name).alias("kind"), score.alias("score"))

        return let(running_sums(widths), lambda ends: F.filter(
            F.transform(f["matches"], lambda m, i: span(m, i, ends)), lambda s: s["score"] >= LEAST_SCORE))

    none = F.array().cast("array<struct<start:long,rank:int,end:long,kind:string,score:double>>")
    return F.when(text.rlike(kind.hint), let(found, spans)).otherwise(none)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``personal``: kind, start, end (exclusive) and score of each span, by start, then as the kinds are listed.

    Positions count code points of the whole text. Spans of different kinds may
    overlap. A null text becomes empty; a column of that name is replaced.
    """
    docs = with_text(docs)
    found = F.sort_array(F.concat(*[spans_of(docs["text"], kind, rank) for rank, kind in enumerate(BASE + OTHERS)]))
    return docs.withColumn("personal", F.transform(found, lambda s: F.struct(s["kind"], s["start"], s["end"], s["score"])).cast(f"array<{SPAN}>"))


def personal_data_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many spans of each base kind it has, a digest of them, and all spans as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kinds: F.filter("personal", lambda s: s["kind"].isin([k.name for k in kinds]))
    counts = [F.size(of([kind])).cast("long").alias(f"n_{kind.name}") for kind in BASE]
    return find_personal_data(docs.select("doc_id", "text")).select(
        "doc_id", *counts, F.sha2(listed(of(BASE)), 256).alias("base_sha256"), listed(F.col("personal")).alias("spans"))
