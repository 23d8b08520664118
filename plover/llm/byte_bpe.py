"""Byte-level BPE encoding and decoding by tree reduction.

A text is halved until the parts are small, each part is encoded by itself, and
neighbours are joined on the way up.  Near a cut both sides may have wrong
tokens, so the join re-encodes a window around it that grows until both of its
edges are places where every text splits.  The tokens outside the window are
then final: the split pattern never lets a match contain a white-space character
right after another kind of character, so the text before such a place and the
text from it on are always encoded independently.  Decoding joins byte strings
up the same tree.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StructField, StructType

# How the vocabulary splits texts before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A split in every text: something else than white space, then a blank or a line feed.
_SURE_SPLIT = re.compile(r"\S(?=[ \n])")


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from the content of a ``.tiktoken`` file."""
    pairs = (line.split() for line in data.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class TreeCodec:
    """Encodes and decodes texts of any length in parts of ``leaf`` characters."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, leaf: int = 4096):
        encoding = tiktoken.Encoding("tree", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._encode_part: Callable[[str], list[int]] = encoding.encode_ordinary
        self._bytes_of = np.empty(max(ranks.values()) + 1, dtype=object)
        self._bytes_of[list(ranks.values())] = list(ranks)
        self._leaf = leaf

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self._leaf:
            return self._encode_part(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle), self._encode(text, middle, end))

    def _join(self, text: str, start: int, middle: int, end: int, left: list[int], right: list[int]) -> list[int]:
        """Tokens of ``text[start:end]`` from those of its halves."""
        size = 16
        while True:  # the last sure split before the cut, or the whole left half
            low = max(start, middle - size)
            splits = [m.end() for m in _SURE_SPLIT.finditer(text, low, middle)]
            if splits or low == start:
                first = splits[-1] if splits else start
                break
            size *= 2
        size = 16
        while True:  # the first one after it, or the whole right half
            high = min(end, middle + size)
            split = _SURE_SPLIT.search(text, middle, high)
            if split or high == end:
                last = split.end() if split else end
                break
            size *= 2
        keep = len(left) - self._count(reversed(left), text[first:middle])
        skip = self._count(right, text[middle:last])
        left[keep:] = self._encode_part(text[first:last])
        left.extend(right[skip:] if skip else right)
        return left

    def _count(self, tokens: Iterator[int] | list[int], part: str) -> int:
        """How many of ``tokens`` make up exactly ``part``."""
        left, n = len(part.encode("utf-8", "replace")), 0
        for token in tokens:
            if left <= 0:
                break
            left -= len(self._bytes_of[token])
            n += 1
        return n

    def decode(self, tokens: list[int] | np.ndarray) -> bytes:
        if len(tokens) <= self._leaf:
            return b"".join(self._bytes_of[np.asarray(tokens, dtype=np.int64)].tolist())
        middle = len(tokens) // 2
        return self.decode(tokens[:middle]) + self.decode(tokens[middle:])


def _values(column: pa.Array) -> list:
    """A column's values; lists of numbers as arrays, without an object for each number."""
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    numbers, ends = column.values.to_numpy(), column.offsets.to_numpy()
    given = column.is_valid().to_pylist()
    return [numbers[a:b] if ok else None for a, b, ok in zip(ends, ends[1:], given, strict=False)]


def _map_rows(df: DataFrame, function: Callable[[], Callable], value: str, name: str, kind: DataType) -> DataFrame:
    """``df`` with the column ``name`` added: the result for each ``value``, null
    for null.  ``function`` is called once per task and gives what to apply."""
    arrow = to_arrow_type(kind)
    names, at = [*df.columns, name], df.columns.index(value)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = function()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                made = [None if v is None else apply(v) for v in _values(part.column(at))]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(made, arrow)], names)

    return df.mapInArrow(run, StructType([*df.schema, StructField(name, kind)]))


def encode(docs: DataFrame, ranks_file: bytes, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids array<int>``: the tokens of each whole text, as the
    ``tiktoken`` library gives them without special tokens; null for null."""
    data = docs.sparkSession.sparkContext.broadcast(ranks_file)
    texts = docs.select(key, text)

    def encoder() -> Callable[[str], np.ndarray]:
        codec = TreeCodec(read_ranks(data.value))
        return lambda t: np.array(codec.encode(t), dtype=np.int32)

    return _map_rows(texts, encoder, text, "ids", ArrayType(IntegerType())).select(key, "ids")


def decode(encoded: DataFrame, ranks_file: bytes, *, ids: str = "ids") -> DataFrame:
    """``encoded`` with the column ``data binary``: the bytes its tokens stand for."""
    data = encoded.sparkSession.sparkContext.broadcast(ranks_file)
    return _map_rows(encoded, lambda: TreeCodec(read_ranks(data.value)).decode, ids, "data", BinaryType())
