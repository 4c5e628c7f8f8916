"""Chat formatting: turns of typed parts become one training text with a loss mask.

A turn is written as ``<|turn|>role<|text|>content<|end|>``. Its content is the
turn's parts in order: text as it stands, and a placeholder for each image,
audio clip or document, whose reference and token count are listed beside the
text. Control strings inside texts are escaped, so the turns can be read back
without loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.common import let

# A backslash after the first character keeps these strings of common chat templates from acting in a text.
CONTROL = r"\||/?s>|/?INST\]"

# Tokens that a model spends on an attachment: per tile of an image's sides, per second, per page.
TILE_PIXELS = 28
TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 256

PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, rf"([<\[])(?={CONTROL})", r"$1\\")


def unescape(text: Column) -> Column:
    plain = F.regexp_replace(text, rf"([<\[])\\(?={CONTROL})", "$1")
    return F.replace(plain, F.lit("\\\\"), F.lit("\\"))


def _visit(part: Column) -> Column:
    """A part's text and, for an attachment, its placeholder and token count."""
    tiles = lambda side: F.ceil(F.coalesce(part[side], F.lit(0)) / TILE_PIXELS)
    tokens = (F.when(part["type"] == "image", tiles("width") * tiles("height"))
              .when(part["type"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * TOKENS_PER_SECOND))
              .when(part["type"] == "document", F.coalesce(part["pages"], F.lit(0)) * TOKENS_PER_PAGE))
    text = F.when(tokens.isNull(), F.coalesce(part["text"], F.lit(""))).otherwise(
        F.concat(F.lit("<|"), part["type"], F.lit("|>")))
    return F.struct(text.alias("text"), part["type"].alias("type"), part["ref"].alias("ref"), tokens.cast("long").alias("tokens"))


def _content(visited: Column) -> Column:
    """The parts in order. Neighbouring texts are escaped together, as a control string can begin in one and end in the next."""
    def add(so_far: Column, part: Column) -> Column:
        longer = F.struct(so_far["done"].alias("done"), F.concat(so_far["open"], part["text"]).alias("open"))
        closed = F.struct(F.concat(so_far["done"], escape(so_far["open"]), part["text"]).alias("done"), F.lit("").alias("open"))
        return F.when(part["tokens"].isNull(), longer).otherwise(closed)

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))
    return F.aggregate(visited, start, add, lambda end: F.concat(end["done"], escape(end["open"])))


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted``, ``n_turns``, ``loss_mask`` and ``attachments``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and either ``text`` or
    ``parts``, an array of :data:`PART`; other columns are ignored. Turns stand
    in order of ``turn``, then role and text; repeated rows stay. Null roles
    and texts count as empty, and turns with a null ``conv_id`` form one
    conversation. A part of an unknown type counts as text. ``loss_mask`` lists
    start (from 1) and length, in code points, of the texts of ``loss_role``;
    ``attachments`` lists turn, type, reference and token count.
    """
    if "parts" in turns.columns:
        parts = F.coalesce(turns["parts"].cast(f"array<{PART}>"), F.array().cast(f"array<{PART}>"))
    else:
        parts = F.array(F.from_json(F.lit("{}"), PART).withField("text", turns["text"].cast("string")))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.transform(parts, _visit).alias("visited"))
    rows = rows.select("conv_id", "turn", "role", "visited", _content(F.col("visited")).alias("content"),
                       F.concat(F.lit("<|turn|>"), escape(F.col("role")), F.lit("<|text|>")).alias("head"))

    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    text = F.concat("head", "content", F.lit("<|end|>"))
    before = F.coalesce(F.sum(F.length(text)).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ordered = rows.select(
        "conv_id", "turn", "role", "visited", text.alias("formatted"), F.row_number().over(order).alias("at"),
        (before + F.length("head") + 1).cast("long").alias("start"), F.length("content").cast("long").alias("length"))
    attached = F.transform(F.filter("visited", lambda p: p["tokens"].isNotNull()),
                           lambda p: F.struct(F.col("turn"), p["type"].alias("type"), p["ref"].alias("ref"), p["tokens"].alias("tokens")))
    gathered = ordered.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "at", "formatted", "start", "length", (F.col("role") == loss_role).alias("loss"), attached.alias("attached")))).alias("turns"))
    return gathered.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join("turns.formatted", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: F.struct(t["start"], t["length"])).alias("loss_mask"),
        F.flatten("turns.attached").alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "<|text|>", 1)
        text = F.substring_index(F.substring_index(piece, "<|text|>", -1), "<|end|>", 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.filter(F.split(formatted, r"<\|turn\|>"), lambda _, i: i > 0), turn)


def loss_text(formatted: Column, mask: Column) -> Column:
    """The text under a loss mask, unescaped and joined."""
    return F.array_join(F.transform(mask, lambda m: unescape(
        F.substring(formatted, m["start"].cast("int"), m["length"].cast("int")))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted text: turn count and digests of all turns and of the loss text."""
    listed = lambda found: F.array_join(F.transform(found, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    found = format_conversations(turns).select(
        "conv_id", let(read_turns(F.col("formatted")), lambda t: F.struct(
            F.size(t).cast("long").alias("n_turns"), F.sha2(listed(t), 256).alias("turns_sha256"))).alias("turns"),
        let(loss_text(F.col("formatted"), F.col("loss_mask")), lambda t: F.struct(
            F.length(t).cast("long").alias("loss_chars"), F.sha2(t, 256).alias("loss_sha256"))).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    return found.select("conv_id", "turns.*", "loss.*", "formatted_chars")
