"""Quality rules whose thresholds follow each language and source.

Every document gets a few measures. Quantile sketches of them, one per
language and source, set how far a measure may lie above its usual range; the
fewer documents a source has, the more its language's merged sketch counts.
Nothing here leaves Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.common import let, with_text, written

# White space between words: the space and the ASCII characters 9 to 13.
GAP = r"[\x20\x09-\x0D]+"
NOT_GAP = r"[^\x20\x09-\x0D]"

WINDOW = 5

# Measures that the adaptive rules judge, each high in text that is not prose.
MEASURES = ("marks_share", "capitals_share", "word_length", "dup_lines_share")

# A measure may lie this many interquartile ranges above the upper quartile.
# The least range keeps rules calm where nearly all documents agree.
REACH = 6.0
# Junk in a source raises its upper quartile, but hardly its lowest tenth. So a measure may also lie at most this
# many times the spread of that tenth, or this many least ranges if that is more, above the lowest tenth.
LOW_REACH = 16.0
LOW_RANGES = 8.0
LEAST_RANGE = {"marks_share": 0.01, "capitals_share": 0.02, "word_length": 0.5, "dup_lines_share": 0.05}

# Shares are taken as if a text had so many more plain characters or lines: in a short one, a single mark or line says little.
PLAIN = {"word_chars": 50, "n_lines": 5}

# The language's quantiles count as much as those of so many documents of the source.
LANGUAGE_WEIGHT = 200


def repeated_words(hashes: Column) -> Column:
    """How many words lie in windows of five that occur twice or more, from the words' hashes."""
    def count(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(o: Column) -> Column:
            same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
            # The index comes with the element, so a neighbour is one lookup away.
            paired = F.transform(o, lambda w, k: F.struct(
                w["i"].alias("i"), (same(w, F.get(o, k - 1)) | same(w, F.get(o, k + 1))).alias("again")))
            return F.sort_array(F.transform(F.filter(paired, lambda p: p["again"]), lambda p: p["i"]))

        gaps = lambda s: F.transform(s, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - i, F.lit(WINDOW))))
        covered = F.aggregate(let(let(ordered, starts), gaps), F.lit(0), lambda a, b: a + b)
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered)

    windows = lambda h: F.slice(F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW)])),
                                1, F.greatest(F.size(h) - WINDOW + 1, F.lit(0)))
    return let(let(hashes, windows), count)


def measure(docs: DataFrame) -> DataFrame:
    """Add word and line counts and the measures of each whole text; a null text has no words."""
    docs = with_text(docs)
    words = F.array_remove(F.split("text", GAP), "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(NOT_GAP))
    counts = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(F.transform(w, lambda x: F.xxhash64(x))).cast("long").alias("n_repeat_words")))
    removed = lambda pattern: (F.length("text") - F.length(F.regexp_replace("text", pattern, ""))).cast("long")
    line_counts = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    measured = docs.select(
        *[docs[c] for c in docs.columns], counts.alias("_counts"), line_counts.alias("_lines"),
        removed(r"[#*$%&|<>]+").alias("n_symbols"), removed(r"[!-/:-@\[-`{-~]+").alias("_marks"),
        removed(r"\p{Lu}+").alias("_capitals"))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole) + PLAIN.get(whole, 0)), F.lit(0.0))
    return (measured.select(*docs.columns, "_counts.*", "_lines.*", "n_symbols", "_marks", "_capitals")
            .select(*docs.columns, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    share("_marks", "word_chars").alias("marks_share"),
                    share("_capitals", "word_chars").alias("capitals_share"),
                    share("word_chars", "n_words").alias("word_length"),
                    share("n_dup_lines", "n_lines").alias("dup_lines_share")))


def thresholds(measured: DataFrame) -> DataFrame:
    """The highest usual value of each measure, per language and source (nulls form groups of their own)."""
    sketches = measured.where("n_words > 0").groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    by_lang = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(m) for m in MEASURES])

    def highest(m: str) -> Column:
        def quantile(q: float) -> Column:
            own, of_lang = (F.kll_sketch_get_quantile_double(F.col(f"{side}.{m}"), F.lit(q)) for side in ("own", "of_lang"))
            return (F.col("n") * own + LANGUAGE_WEIGHT * of_lang) / (F.col("n") + LANGUAGE_WEIGHT)

        lowest, low, lower, upper = map(quantile, (0.02, 0.1, 0.25, 0.75))
        usual = upper + REACH * F.greatest(upper - lower, F.lit(LEAST_RANGE[m]))
        bound = low + F.greatest(LOW_REACH * (low - lowest), F.lit(LOW_RANGES * LEAST_RANGE[m]))
        return F.least(usual, bound).alias(f"{m}_limit")

    own, lang = sketches.alias("own"), by_lang.alias("of_lang")
    return own.join(lang, F.col("own.lang").eqNullSafe(F.col("of_lang.lang"))).select(
        F.col("own.lang").alias("lang"), "source", *[highest(m) for m in MEASURES])


def verdicts(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents."""
    limits = thresholds(measured).alias("limits")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    within = F.lit(True)
    for m in MEASURES:
        within &= F.coalesce(F.col(m) <= F.col(f"{m}_limit"), F.lit(True))
    same = (F.col("docs.lang").eqNullSafe(F.col("limits.lang")) & F.col("docs.source").eqNullSafe(F.col("limits.source")))
    return measured.alias("docs").join(limits, same, "left").select("docs.*", failed.alias("base_failed"), (~failed & within).alias("kept"))


def judge(docs: DataFrame) -> DataFrame:
    """Per document: its counts, ``base_failed``, the verdict ``kept``, and its measures.

    Texts of under ten words, or with over a fifth of their words in repeated
    windows, fail outright. The others are kept unless a measure exceeds the
    limit of their language and source. Repeated rows are judged each; columns
    beyond id, text, language and source are left out.
    """
    measured = written(measure(docs.select("doc_id", "lang", "source", "text")).drop("text"), "quality-measures")
    return verdicts(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *MEASURES)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that :func:`judge` keeps, with all their columns."""
    measured = written(measure(docs.select("lang", "source", "text", F.struct("*").dropFields("text").alias("row"))), "quality-documents")
    return verdicts(measured).where("kept").select(
        *[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
