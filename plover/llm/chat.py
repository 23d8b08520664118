"""Formatting conversations of typed parts for training.

A turn's content is an array of parts: text, image, audio or document.  A
visitor writes text as it is and every attachment as a placeholder, in order,
and records what the placeholder refers to and how many tokens it will expand
to.  Turns are framed by control strings::

    <|turn|>assistant<|says|>text<|image|>more text<|end|>

Where a text itself contains ``<|``, a backslash is put between the two
characters, and one more if there are some already, so no text can pose as a
control string and every text can be read back exactly.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
# Attachments become tokens by image patches of this many pixels squared, by
# seconds of sound and by pages.
PATCH, TOKENS_PER_SECOND, TOKENS_PER_PAGE = 28, 25, 256


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def text_part(text: Column | str) -> Column:
    """A text as the only part of a turn's content."""
    text = F.col(text) if isinstance(text, str) else text
    rest = [F.lit(None).cast(t).alias(n) for n, t in (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *rest)).cast(f"array<{PART}>")


def expanded_tokens(part: Column) -> Column:
    """Tokens an attachment expands to, at least 1; 0 for text."""
    side = [F.ceil(F.coalesce(part[c], F.lit(1)) / PATCH) for c in ("width", "height")]
    tokens = (
        F.when(part["kind"] == "image", side[0] * side[1])
        .when(part["kind"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * TOKENS_PER_SECOND))
        .otherwise(F.coalesce(part["pages"], F.lit(1)) * TOKENS_PER_PAGE)
    )
    return F.when(_is_text(part), 0).otherwise(F.greatest(tokens, F.lit(1))).cast("bigint")


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def _mark(part: Column) -> Column:
    """An attachment's placeholder.  Its kind can neither end it nor pose as a
    control string."""
    name = F.regexp_replace(part["kind"], r"\W", "_")
    return F.concat(F.lit("<|"), F.when(name.isin("turn", "says", "end"), F.concat(name, F.lit("_"))).otherwise(name), F.lit("|>"))


def visit(parts: Column | str) -> Column:
    """What the parts of a turn contribute to the formatted text.

    Texts between two attachments are joined before they are escaped, so that none
    can complete a control string which another begins.
    """
    parts = F.col(parts) if isinstance(parts, str) else parts
    numbered = F.transform(parts, lambda p, i: F.when(~_is_text(p), i))
    borders = F.concat(F.array(F.lit(-1)), F.array_compact(numbered), F.array(F.size(parts)))

    def write(at: Column) -> Column:
        def stretch(j: Column) -> Column:
            texts = F.slice(parts, at[j] + 2, at[j + 1] - at[j] - 1)
            text = F.array_join(F.transform(texts, lambda p: F.coalesce(p["text"], F.lit(""))), "")
            return F.concat(escape(text), F.coalesce(_mark(F.get(parts, at[j + 1])), F.lit("")))

        return F.array_join(F.transform(F.sequence(F.lit(0), F.size(at) - 2), stretch), "")

    # As an array's only element, the borders are found once and not for every stretch.
    return F.when(parts.isNotNull(), F.transform(F.array(borders), write)[0])


def format_conversations(
    turns: DataFrame, *, key: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts", learned: str = "assistant"
) -> DataFrame:
    """One row per conversation: ``key``, ``n_turns``, ``formatted``, ``spans``,
    ``attachments`` and ``expanded_tokens``.

    ``parts`` is an array of the fields of ``PART``.  Turns are ordered by
    ``turn``, then role and content; null roles and texts count as empty, and
    rows with a null key are one conversation.  ``spans`` is the loss mask: where
    the content of ``learned`` turns lies, by ``start`` and ``length`` in
    characters and ``byte_start`` and ``byte_length`` in UTF-8.  ``attachments``
    lists turn, part, kind, reference and tokens of every placeholder.  Part
    kinds other than text are written as placeholders of their name.
    """
    says = visit(parts)
    who = F.coalesce(F.col(role), F.lit(""))
    found = F.filter(
        F.transform(
            parts, lambda p, i: F.struct(i.alias("part"), p["kind"].alias("kind"), p["ref"].alias("ref"), expanded_tokens(p).alias("tokens"))
        ),
        lambda a: a["tokens"] > 0,
    )
    written = turns.select(
        F.col(key),
        F.col(turn).alias("_turn"),
        who.alias("_role"),
        F.concat(F.lit(TURN), escape(who), F.lit(SAYS)).alias("_head"),
        F.coalesce(says, F.lit("")).alias("_says"),
        F.coalesce(found, F.array()).alias("_found"),
    )
    order = Window.partitionBy(key).orderBy("_turn", "_role", "_says")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = {n: F.sum(f("_head") + f("_says") + len(END)).over(so_far) for n, f in (("_end", F.length), ("_byte_end", F.octet_length))}
    placed = written.withColumns({"_nth": F.row_number().over(order), **ends})
    span = F.struct(
        (F.col("_end") - len(END) - F.length("_says")).alias("start"),
        F.length("_says").alias("length"),
        (F.col("_byte_end") - len(END) - F.octet_length("_says")).alias("byte_start"),
        F.octet_length("_says").alias("byte_length"),
    )
    noted = F.transform("_found", lambda a: F.struct((F.col("_nth") - 1).alias("turn"), a["part"], a["kind"], a["ref"], a["tokens"]))
    collected = placed.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("_nth", F.concat("_head", "_says", F.lit(END)).alias("text")))).alias("_all"),
        F.array_sort(F.collect_list(F.when(F.col("_role") == learned, span))).alias("spans"),
        F.array_sort(F.flatten(F.collect_list(noted))).alias("attachments"),
    )
    return collected.select(
        key,
        F.size("_all").cast("bigint").alias("n_turns"),
        F.array_join(F.transform("_all", lambda t: t["text"]), "").alias("formatted"),
        "spans",
        "attachments",
        F.aggregate("attachments", F.lit(0).cast("bigint"), lambda n, a: n + a["tokens"]).alias("expanded_tokens"),
    )


def read_turns(formatted: Column | str) -> Column:
    """The turns of a formatted text of text parts: an array of structs of
    ``role`` and ``text``, unescaped."""
    quoted = {m: f"\\Q{m}\\E" for m in (TURN, SAYS, END)}
    turns = F.filter(F.split(formatted, quoted[END]), lambda t: t != "")
    fields = F.transform(turns, lambda t: F.split(F.substring(t, len(TURN) + 1, 2**31 - 1), quoted[SAYS]))
    return F.transform(fields, lambda f: F.struct(unescape(f[0]).alias("role"), unescape(f[1]).alias("text")))


def learned_text(formatted: Column | str, spans: Column | str) -> Column:
    """All text under the loss mask, unescaped and joined without gaps."""

    def cut(data: Column) -> Column:
        def part(s: Column) -> Column:
            return F.decode(F.substring(data, s["byte_start"].cast("int") + 1, s["byte_length"].cast("int")), "UTF-8")

        return F.array_join(F.transform(spans, lambda s: unescape(part(s))), "")

    # As an array's only element, the bytes are made once and not for every span.
    return F.transform(F.array(F.encode(formatted, "UTF-8")), cut)[0]
