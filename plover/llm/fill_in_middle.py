"""Rearranging texts so that a model learns to fill in their middle.

A text is cut at line borders into prefix, middle and suffix, which are written
in another order behind marks.  Where it is cut and how it is written follow
from a hash of its key, so every run gives the same.

Texts travel as pieces of some lines, keyed by text and place in the output.
Spark brings each text's pieces together and sorts them within partitions, so
they stream through the digest of the output one after another.  Sorted again by
their place in the text, which the marks tell, the same pieces restore it.  No
task holds more than a few batches of pieces.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PLACES = {PREFIX.encode(): 0, MIDDLE.encode(): 1, SUFFIX.encode(): 2}  # in the text
PIECE_CHARS = 1 << 16
_LINE = re.compile(r"[^\n]*\n|[^\n]+")


class Head(NamedTuple):
    key: Any
    n: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None


NO_HEAD = (None,) * len(Head._fields)


def cut(key: Any, text: str, *, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> tuple[Head, list[str]]:
    """How the text with this key is written, and its output in parts: marks,
    and the sections between them.

    A text stays plain if it is empty or holds a mark, and ``percent`` of the
    others do not; of these, ``suffix_first`` percent begin with the suffix.
    """
    ends = [0, *(m.end() for m in _LINE.finditer(text))]
    n = len(ends) - 1
    name = "" if key is None else key
    digits = hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
    first, second, share, order = (int(digits[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or share % 100 >= percent:
        return Head(key, n, "plain", None, None), [text]
    start, end = (ends[i] for i in sorted((first % (n + 1), second % (n + 1))))
    form = "spm" if order % 100 < suffix_first else "psm"
    sections = {PREFIX: text[:start], MIDDLE: text[start:end], SUFFIX: text[end:]}
    return Head(key, n, form, start, end - start), [part for mark in ORDERS[form] for part in (mark, sections[mark])]


def _chunks(part: str) -> Iterator[str]:
    """A part in pieces of whole lines, each as short as it can be from
    ``PIECE_CHARS`` characters on."""
    start = 0
    while start < len(part):
        end = part.find("\n", start + PIECE_CHARS) + 1 or len(part)
        yield part[start:end]
        start = end


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in Arrow batches of some megabytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + len(row[5] or b"")
        if size > 4 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema, strict=True)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, 1024).columns), strict=True)


def _emit(rows: Iterator[tuple], **options: int) -> Iterator[tuple]:
    """Every piece of a task's texts under its text's identity and place, the
    head of each text before them."""
    seen: Counter[int] = Counter()
    task = TaskContext.get().partitionId()
    for key, text in rows:
        text = text or ""
        # Repeated rows are told apart by number, which does not depend on the order of rows.
        content = xxhash.xxh64_intdigest(f"{key}\n{text}".encode("utf-8", "replace")) - (1 << 63)
        identity = (content, task, seen[content])
        seen[content] += 1
        head, parts = cut(key, text, **options)
        yield (*identity, -1, -1, None, *head, None, None)
        for place, piece in enumerate(piece for part in parts for piece in _chunks(part)):
            yield (*identity, 0, place, piece.encode("utf-8", "replace"), *NO_HEAD, None, None)


def _write(pieces: Iterator[tuple], texts: bool) -> Iterator[tuple]:
    """Put the output together: its digest goes to the text's head, and every
    piece gets the section it is from."""
    head, written, output, section = None, hashlib.sha256(), [], 0

    def finished() -> Iterator[tuple]:
        if head:
            yield (*head[:11], written.hexdigest(), b"".join(output).decode() if texts else None)

    for row in pieces:
        piece = row[5]
        if piece is None:
            yield from finished()
            head, written, output, section = row, hashlib.sha256(), [], 0
            continue
        written.update(piece)
        if texts:
            output.append(piece)
        if head[8] != "plain" and piece in PLACES:
            section = PLACES[piece]
        else:
            yield (*row[:3], section, *row[4:])
    yield from finished()


def _restore(pieces: Iterator[tuple]) -> Iterator[tuple]:
    """The digest of each text from its pieces in their old order, in place of
    the last piece."""
    head, restored = None, hashlib.sha256()
    for row in pieces:
        if row[5] is not None:
            restored.update(row[5])
            continue
        if head:
            yield (*head[:5], restored.hexdigest().encode(), *head[6:])
        head, restored = row, hashlib.sha256()
    if head:
        yield (*head[:5], restored.hexdigest().encode(), *head[6:])


def fill_in_middle(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", texts: bool = True, seed: int = 7, percent: int = 100, suffix_first: int = 50
) -> DataFrame:
    """One row for each row of ``docs``: ``key``, the number ``n`` of lines, the
    ``form`` (``plain``, ``psm`` or ``spm``, by the order of sections),
    ``prefix_chars`` and ``middle_chars`` (null if plain), the digests
    ``output_sha256`` and ``restored_sha256`` and, with ``texts``, the ``output``.

    The restored text is put together from the output alone.  Null texts count as
    empty and are plain; a null key counts as an empty one; repeated rows give
    repeated results.  See :func:`cut` for the other arguments.
    """
    identity = [StructField("content", LongType()), StructField("task", IntegerType()), StructField("copy", IntegerType())]
    place = [StructField("section", IntegerType()), StructField("place", IntegerType()), StructField("piece", BinaryType())]
    head = [StructField("key", docs.schema[key].dataType), StructField("n", LongType()), StructField("form", StringType())]
    head += [StructField(c, LongType()) for c in ("prefix_chars", "middle_chars")]
    schema = StructType([*identity, *place, *head, StructField("output_sha256", StringType()), StructField("output", StringType())])
    arrow = to_arrow_schema(schema)

    def through(df: DataFrame, step: Callable[[Iterator[tuple]], Iterator[tuple]]) -> DataFrame:
        return df.mapInArrow(lambda batches: _batches(step(_rows(batches)), arrow), schema)

    whole = ["content", "task", "copy"]
    emitted = through(docs.select(key, text), partial(_emit, seed=seed, percent=percent, suffix_first=suffix_first))
    written = through(emitted.repartition(*whole).sortWithinPartitions(*whole, "place"), partial(_write, texts=texts))
    restored = through(written.sortWithinPartitions(*whole, "section", "place"), _restore)
    columns = [F.col("key").alias(key), "n", "form", "prefix_chars", "middle_chars", "output_sha256"]
    return restored.select(*columns, F.col("piece").cast("string").alias("restored_sha256"), *(["output"] if texts else []))
