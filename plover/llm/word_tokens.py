"""Fast encoding with a word-level BPE tokenizer file.

Handles the tokenizers whose text is composed (NFC), lower-cased and split into
words that are merged separately, each ending in ``</w>``.  Texts in Latin
script are merged by ``tiktoken`` with the file's own merge list, a space
standing for the word end, which is several times as fast as the
``tokenizers`` library; other texts go through that library.  Both give the ids
that the file defines.
"""

from __future__ import annotations

import json
import re
import unicodedata

import numpy as np
import tiktoken
from tokenizers import Tokenizer

WORD_END = b" "
WHITE_SPACE = "\t\n\v\f\r\x85\xa0"
# Letters and numbers up to U+024F.  Words are runs of letters, single numbers,
# English contractions and runs of anything else but white space.
_LETTERS = "a-zA-ZªµºÀ-ÖØ-öø-ɏ"
_NUMBERS = "0-9²³¹¼-¾"
_NOT_LETTERS = re.compile(f"('(?:s|t|re|ve|m|ll|d)|[{_NUMBERS}]|[^ {_LETTERS}{_NUMBERS}]+)")
# Other scripts, and control characters that only Python takes for white space.
_OTHER = re.compile("[^\x00-\x1b\x20-ɏ]")


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable character:
    printable ones as themselves, the rest from U+0100 on, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def _merged(parts: list[bytes], rank: dict[tuple[bytes, bytes], int]) -> list[bytes]:
    """Merge neighbours, the lowest rank first, until no merge applies."""
    while len(parts) > 1:
        best = min(zip(parts, parts[1:]), key=lambda p: rank.get(p, len(rank)))
        if best not in rank:
            break
        out, i = [], 0
        while i < len(parts):
            if tuple(parts[i : i + 2]) == best:
                out.append(parts[i] + parts[i + 1])
                i += 2
            else:
                out.append(parts[i])
                i += 1
        parts = out
    return parts


def load_merges(tokenizer_json: str) -> tuple[dict[bytes, int], list[int]]:
    """From a tokenizer file's text: the merge rank of every token's bytes, and
    the token id of every rank.

    A merge result that its own bytes never lead to is left out: no text can
    contain it, whereas merging by bytes alone would produce it.
    """
    model = json.loads(tokenizer_json)["model"]
    byte_of = _byte_of_symbol()

    def raw(token: str) -> bytes:
        stem = token.removesuffix("</w>")
        return bytes(byte_of[c] for c in stem) + WORD_END * (stem != token)

    pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
    order = {(raw(a), raw(b)): i for i, (a, b) in enumerate(pairs)}
    ranks = {bytes([b]): b for b in range(256)} | {bytes([b]) + WORD_END: 256 + b for b in range(256)}
    symbol = {b: c for c, b in byte_of.items()}
    ids = [model["vocab"].get(symbol[b], 0) for b in range(256)]
    ids += [model["vocab"].get(symbol[b] + "</w>", 0) for b in range(256)]
    for a, b in pairs:
        token = raw(a) + raw(b)
        body = token.removesuffix(WORD_END)
        start = [bytes([c]) for c in body]
        if token != body:
            start[-1] += WORD_END
        if token not in ranks and _merged(start, order) == [token]:
            ranks[token] = len(ids)
            ids.append(model["vocab"][a + b])
    return ranks, ids


class WordEncoder:
    """Encodes whole texts with the merges of :func:`load_merges`."""

    def __init__(self, tokenizer_json: str, merges: tuple[dict[bytes, int], list[int]]):
        ranks, ids = merges
        self._ids = np.array(ids, dtype="<u4")
        self._merge = tiktoken.Encoding(
            "words", pat_str=r"\S+ ", mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self._json = tokenizer_json
        self._whole: Tokenizer | None = None

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without special tokens, as unsigned 32-bit integers."""
        plain = unicodedata.normalize("NFC", text).lower()
        if _OTHER.search(plain):
            if self._whole is None:
                self._whole = Tokenizer.from_str(self._json)
                self._whole.encode_special_tokens = True
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, dtype="<u4")
        for space in WHITE_SPACE:
            plain = plain.replace(space, " ")
        apart = " ".join(_NOT_LETTERS.split(plain)) + " "
        return self._ids[np.array(self._merge(apart), dtype=np.int64)]
