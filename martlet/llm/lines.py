"""De-duplication over windows of three lines or pieces of long lines, with Spark's own functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.common import let, with_text, written

WINDOW = 3

# Common windows are dealt to several tasks.
COMMON, SALTS = 2000, 32

# Longer lines are cut into pieces of at most so many characters, so that a long passage fills a window on any number of lines.
LONGEST = 100
# A piece ends with a sentence if that has 20 characters or more, else after a word, else anywhere.
PIECE = (r"(?s)\x20*+(?:.{19,%d}?(?:[.!?](?:\s++|\z)|[\u3002\uFF01\uFF1F]\s*+)|.{1,%d}(?:\s++|\z)|.{1,%d})"
         % (LONGEST - 1, LONGEST, LONGEST))


def pieces(text: Column) -> Column:
    """The lines of a text, long ones in pieces, each with the number of its line."""
    def cut(line: Column, i: Column) -> Column:
        parts = F.when(F.length(F.trim(line)) > LONGEST, F.regexp_extract_all(line, F.lit(PIECE), F.lit(0))).otherwise(F.array(line))
        return F.transform(parts, lambda part: F.struct(part.alias("piece"), i.alias("line")))

    return F.flatten(F.transform(F.split(text, "\n"), cut))


def joined_pieces(kept: Column) -> Column:
    """The text of the pieces that are left, with line breaks between pieces of different lines."""
    return F.array_join(F.transform(kept, lambda p, k: F.when(
        F.get(kept, k - 1)["line"] != p["line"], F.concat(F.lit("\n"), p["piece"])).otherwise(p["piece"])), "")


def filled(found: Column) -> Column:
    """The positions of the pieces that are not blank."""
    return F.filter(F.transform(found, lambda p, i: F.when(F.trim(p["piece"]) != "", i)), lambda i: i.isNotNull())


def piece_windows(found: Column) -> Column:
    """For each run of three non-blank pieces: a hash of all, one of the first, and the number of that among them."""
    stripped = F.filter(F.transform(found, lambda p: F.trim(p["piece"])), lambda piece: piece != "")

    def windows(hashes: Column) -> Column:
        return F.slice(F.transform(hashes, lambda h, i: F.struct(
            F.xxhash64(F.slice(hashes, i + 1, F.lit(WINDOW))).alias("a"), h.alias("b"), i.alias("i"))),
            1, F.greatest(F.size(hashes) - WINDOW + 1, F.lit(0)))

    return let(F.transform(stripped, lambda piece: F.xxhash64(piece)), windows)


def later_windows(found: DataFrame) -> DataFrame:
    """``doc_id``, ``key`` and ``i`` of the windows that occurred before."""
    place = F.struct("doc_id", "key", "i")
    repeated = written(found.groupBy("a", "b").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1"), "repeated-windows")
    # A window that makes up more than one in COMMON of all repeated ones is dealt to SALTS tasks. There are fewer than COMMON of those.
    total = repeated.agg(F.sum("n")).first()[0] or 0
    common = repeated.where(F.col("n") > total / COMMON)
    salt = F.when(F.col("common"), F.pmod(F.xxhash64("doc_id", "key"), F.lit(SALTS)).cast("int")).otherwise(0)
    salts = F.when(F.col("n") > total / COMMON, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    marked = found.join(F.broadcast(common.select("a", "b", F.lit(True).alias("common"))), ["a", "b"], "left")
    return (marked.select("a", "b", salt.alias("salt"), "doc_id", "key", "i")
            .join(repeated.select("a", "b", F.explode(salts).alias("salt"), "first"), ["a", "b", "salt"])
            .where(~place.eqNullSafe(F.col("first"))).select("doc_id", "key", "i"))


def drop_repeated_lines(docs: DataFrame, most: float = 1.0) -> DataFrame:
    """Remove every window of three lines that occurred before; adds ``n_lines`` and ``n_removed``.

    Each piece of a line of over 100 characters counts as a line here. Lines are
    compared without the spaces around them, and blank lines do not count. The
    first occurrence is that of the lowest ``doc_id`` (null first), then the
    lowest position; later ones lose all that they cover. A line that loses only
    some pieces stays with the others; ``n_removed`` counts the lines that are
    gone. Texts of under three pieces stay whole, a null text becomes empty, and
    repeated rows count as one document, so they do not remove each other. A text
    that would lose more than the share ``most`` of its characters stays whole: it
    is a copy, not a text with borrowed passages. Other columns pass through, whatever their names, except the two that are added.
    """
    docs = with_text(docs).drop("n_lines", "n_removed")
    row_key = F.xxhash64("text")
    # Only fingerprints of windows travel; each costs a few bytes, however long its lines are. Texts are cut into pieces once for all.
    found = written(docs.select("doc_id", row_key.alias("key"), F.explode(piece_windows(pieces(F.col("text")))).alias("w"))
                    .select("doc_id", "key", "w.*"), "line-windows")
    starts = later_windows(found).groupBy("doc_id", "key").agg(F.collect_set("i").alias("starts")).alias("later")
    texts = docs.select(F.struct("*").alias("doc"), row_key.alias("key")).alias("texts")
    joined = texts.join(starts, F.col("doc.doc_id").eqNullSafe(F.col("later.doc_id")) & (F.col("texts.key") == F.col("later.key")), "left")

    text = F.col("doc.text")
    covered = F.flatten(F.transform("starts", lambda i: F.sequence(i, i + WINDOW - 1)))
    gone = lambda found: let(filled(found), lambda places: F.transform(F.array_distinct(covered), lambda i: F.get(places, i)))
    kept = lambda found: F.transform(F.array_except(F.sequence(F.lit(0), F.size(found) - 1), gone(found)), lambda i: F.get(found, i))
    left = let(let(pieces(text), kept), lambda kept: F.struct(
        joined_pieces(kept).alias("text"), F.size(F.array_distinct(F.transform(kept, lambda p: p["line"]))).alias("n_lines")))
    n_lines = F.size(F.split(text, "\n"))
    whole = F.struct(text.alias("text"), n_lines.alias("n_lines"))
    enough = let(left, lambda cut: F.when(F.length(cut["text"]) < (1 - most) * F.length(text), whole).otherwise(cut))
    result = joined.select("doc", n_lines.alias("n_lines"), F.when(F.col("starts").isNull(), whole).otherwise(enough).alias("left"))
    return result.select(*[F.col("left.text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns],
                         "n_lines", (F.col("n_lines") - F.col("left.n_lines")).alias("n_removed"))
