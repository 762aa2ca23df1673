"""Formatting chats of typed content parts as training text.

A formatted turn is::

    <|turn|>role<|content|>body<|end|>

``body`` holds the turn's parts in order: text, and one placeholder such as
``<|image|>`` for each attachment.  In texts and roles a backslash becomes two
and ``<|`` becomes ``<\\|``, so markers appear only where the template puts
them and every text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>"

PARTS_SCHEMA = ("array<struct<type: string, text: string, ref: string, width: int, height: int, seconds: double,"
                " pages: int>>")

# What one attachment takes in a model's context, by the units it is cut into.
IMAGE_PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 1024


def text_part(text: Column) -> Column:
    """A turn of one text, as parts."""
    nothing = F.lit(None)
    return F.array(F.struct(F.lit("text"), text, nothing, nothing, nothing, nothing, nothing)).cast(PARTS_SCHEMA)


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def _tokens(part: Column) -> Column:
    patches = lambda side: F.ceil(part[side] / IMAGE_PATCH_PIXELS)
    return F.coalesce(F.when(part["type"] == "image", patches("width") * patches("height"))
                      .when(part["type"] == "audio", F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND))
                      .when(part["type"] == "document", part["pages"] * DOCUMENT_TOKENS_PER_PAGE), F.lit(1)).cast("long")


def format_chats(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                 parts: str = "parts", learn_from: str = "assistant") -> DataFrame:
    """One training text per chat, with its loss mask and its attachments.

    ``turns`` has a row per turn; ``parts`` is a list as in :data:`PARTS_SCHEMA`.
    Parts of type ``text`` (or NULL) are text; any other type is an
    attachment; one named like a marker is written with ``other`` before its name.
    A chat's turns go by ``turn``, ties by role and then body,
    NULLs first.  NULL roles, texts and lists count as empty, repeated rows as
    turns of their own; rows with a NULL ``key`` form one chat.  Other columns
    may have any name.

    Returns ``key``, ``formatted``, ``loss_spans`` (start and length, in
    characters, of the bodies of ``learn_from`` turns), ``attachments``
    (``turn``, ``type``, ``ref`` and ``tokens`` in the order of their
    placeholders) and ``attachment_tokens``.
    """
    listed = F.coalesce(F.col("parts"), F.expr(f"cast(array() as {PARTS_SCHEMA})"))
    # A text that follows another one must not complete a marker begun there.
    later_text = lambda text: F.when(text.startswith("|"), F.concat(F.lit("\\"), text)).otherwise(text)
    own_name = lambda kind: F.when(kind.isin(*[m.strip("<|>") for m in (TURN, CONTENT, END)]), F.concat(F.lit("other "), kind)).otherwise(kind)

    def written(part: Column, i: Column) -> Column:
        text = escaped(F.coalesce(part["text"], F.lit("")))
        return F.when(_is_text(part), F.when(i > 0, later_text(text)).otherwise(text)).otherwise(
            F.concat(F.lit("<|"), escaped(own_name(part["type"])), F.lit("|>")))

    body = F.array_join(F.transform(listed, written), "")
    attached = F.transform(F.filter(listed, lambda p: ~_is_text(p)), lambda p: F.struct(
        F.col("turn"), p["type"].alias("type"), p["ref"].alias("ref"), _tokens(p).alias("tokens")))
    row = turns.select(F.col(key).alias("key"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                       F.col(parts).alias("parts"))
    row = row.select("key", "turn", "role", body.alias("body"), attached.alias("attached"))
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(CONTENT))
    row = row.withColumn("head", head).withColumn("written", F.concat("head", "body", F.lit(END)))
    earlier = Window.partitionBy("key").orderBy("turn", "role", "body").rowsBetween(Window.unboundedPreceding, -1)
    row = row.withColumn("at", F.coalesce(F.sum(F.char_length("written")).over(earlier), F.lit(0)))
    span = F.struct((F.col("at") + F.char_length("head")).cast("int").alias("start"), F.char_length("body").alias("length"))
    chats = row.groupBy("key").agg(F.array_sort(F.collect_list(F.struct(
        "at", "written", "attached", F.when(F.col("role") == learn_from, span).alias("loss")))).alias("turns"))
    attachments = F.flatten(F.col("turns.attached"))
    return chats.select(
        F.col("key").alias(key), F.array_join("turns.written", "").alias("formatted"),
        F.filter("turns.loss", lambda s: s.isNotNull()).alias("loss_spans"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"))


def turns_of(formatted: Column) -> Column:
    """The turns of a formatted chat: a list of ``role`` and ``text``."""
    pieces = F.filter(F.split(formatted, r"<\|turn\|>"), lambda t: t != "")
    return F.transform(pieces, lambda t: F.struct(
        unescaped(F.substring_index(t, CONTENT, 1)).alias("role"),
        unescaped(F.substring_index(F.substring_index(t, CONTENT, -1), END, 1)).alias("text")))


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def formatted_chat_digests(turns: DataFrame) -> DataFrame:
    """Format chats of plain texts and describe what can be read back from the result.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Returns per
    chat the number of turns, a digest of all roles and texts, length and
    digest of the text under the loss mask, and the length of the whole.
    """
    chats = format_chats(turns.withColumn("parts", text_part(F.col("text"))))
    lines = F.array_join(F.transform(turns_of(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = chats.select("conv_id", "formatted", lines.alias("lines"), loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
                           F.size(turns_of(F.col("formatted"))).cast("long").alias("n_turns"))
    return learned.select(
        "conv_id", "n_turns", F.sha2("lines", 256).alias("turns_sha256"), F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), F.char_length("formatted").cast("long").alias("formatted_chars"))
