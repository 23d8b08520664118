"""The corpus operators against brute force, round trips and held-out rows.

All texts, conversations and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plover.llm import byte_bpe, chat, line_dedup, line_quality, neighbours, packing, simhash
from plover.llm.language import fit_language_model, language_of
from plover.llm.licenses import TEMPLATES, licenses_in
from plover.llm.quality_classifier import fit_quality_model, pool_adjacent, quality_of
from plover.llm.queries import tokenizer_file
from plover.llm.word_tokens import WordEncoder, load_merges
from tests.llm.samples import prose


# ------------------------------------------------------------------- packing


def fewest(items: tuple[int, ...], capacity: int) -> int:
    """The least number of sequences, by trying everything."""
    best = len(items)

    def go(left: list[int], rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if not left:
            best = len(rooms)
            return
        for r in set(rooms):
            if r >= left[0]:
                rest = rooms.copy()
                rest.remove(r)
                go(left[1:], [*rest, r - left[0]])
        go(left[1:], [*rooms, capacity - left[0]])

    go(sorted(items, reverse=True), [])
    return best


def test_fixed_sets_keep_the_optimum():
    rng = random.Random(4)
    for _ in range(300):
        capacity = rng.choice([10, 17, 30])
        items = [rng.randint(capacity // 5, capacity) for _ in range(rng.randint(1, 8))]
        left = Counter(items)
        fixed = packing.fix_dominating(left, capacity)
        assert sum(n for n, _ in fixed) + fewest(tuple(left.elements()), capacity) == fewest(tuple(items), capacity)


def test_packed_sequences_have_no_gaps(spark, odd_docs, no_docs):
    file = tokenizer_file("word_bpe_49k.json").decode()
    pieces = packing.token_pieces(odd_docs, file, end_id=1, capacity=64)
    packed = packing.pack(pieces, 64)
    rows = packed.collect()
    assert len(rows) == pieces.count()
    by_sequence: dict[int, list] = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for members in by_sequence.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    joined = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    assert all(joined[s] == b"".join(bytes(r.ids) for r in sorted(m, key=lambda r: r.offset)) for s, m in by_sequence.items())
    empty = packing.pack(packing.token_pieces(no_docs, file, end_id=1, capacity=64), 64)
    assert empty.collect() == []


def test_word_encoder_equals_the_tokenizer():
    file = tokenizer_file("word_bpe_49k.json").decode()
    encoder, whole = WordEncoder(file, load_merges(file)), Tokenizer.from_str(file)
    whole.encode_special_tokens = True
    texts = ["Don't I'LL  ''s!", "a\x00b", "<|endoftext|>", "ΑΣ Σ", "İstanbul ½²", "\x1c x\x85y\xa0z", "漢字 é", "", "a_b\n\n__", prose(2, 500)]
    for text in texts:
        assert encoder.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids, text


# ------------------------------------------------------------------ byte BPE


def test_tree_encoding_equals_encoding_at_once():
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    parts = ["a", "b", " ", "\n", "  ", "'s", "1", "é", "漢", "😀", "\t", "\x1c", "\xa0", ".", "the", " ing", "!!", "　"]
    for leaf in (1, 3, 17):
        codec = byte_bpe.TreeCodec(ranks, leaf=leaf)
        for _ in range(500):
            text = "".join(rng.choices(parts[: rng.randint(1, len(parts))], k=rng.randint(0, 60)))
            assert codec.encode(text) == whole.encode_ordinary(text), (leaf, text)
            assert codec.decode(codec.encode(text)) == text.encode()


def test_byte_tokens_of_odd_rows(odd_docs, no_docs):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    made = byte_bpe.decode(byte_bpe.encode(odd_docs, ranks), ranks)
    got = Counter((r.doc_id, None if r.data is None else bytes(r.data).decode()) for r in made.collect())
    assert got == Counter((r.doc_id, r.text) for r in odd_docs.collect())
    assert byte_bpe.encode(no_docs, ranks).collect() == []


# ------------------------------------------------------------------- filters


def test_language_on_texts_not_learned_from(spark, odd_docs, no_docs):
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ver"]}
    rng = random.Random(1)
    rows = [(i, " ".join("".join(rng.choices(syllables[n], k=3)) for _ in range(60)), n) for i in range(120) for n in syllables]
    docs = spark.createDataFrame(rows, "id int, text string, lang string")
    model = fit_language_model(docs.filter("id < 90"))
    right = docs.filter("id >= 90").select((language_of("text", model)["lang"] == F.col("lang")).alias("ok"))
    assert right.filter("ok").count() >= 58
    found = {r.text: r.l for r in odd_docs.select("text", language_of("text", model).alias("l")).collect()}
    assert all(found[t].lang == "und" and found[t].score == 0 for t in (None, "", " \n\t ", "12 34"))
    assert found["no id"].lang in syllables
    assert fit_language_model(no_docs) is None
    assert {r.l.lang for r in odd_docs.select(language_of("text", None).alias("l")).collect()} == {"und"}


def test_quality_on_texts_not_learned_from(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, prose(i, 80) if i % 2 else "$$$ " + prose(i, 80).upper().replace(" ", "%% ")) for i in range(200)], "doc_id int, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality")).union(spark.createDataFrame([(None, 1), (3, None)], "doc_id int, quality int"))
    model = fit_quality_model(docs.filter("doc_id < 150"), labels)
    scored = docs.filter("doc_id >= 150").select("doc_id", quality_of("text", model).alias("s")).collect()
    assert all((r.s >= 0.7) == (r.doc_id % 2 == 1) for r in scored)
    assert all(0 <= r.s <= 1 for r in odd_docs.select(quality_of("text", model).alias("s")).collect())
    assert fit_quality_model(no_docs, labels) is None
    assert pool_adjacent(np.array([1.0, 3, 2, 2]), np.array([1.0, 1, 1, 2])).tolist() == [1, 2.25, 2.25, 2.25]


def test_license_notices(spark, odd_docs):
    texts = {
        "plain": ("Some words.\nReleased under the MIT license!\nMore words.", [("MIT", 1, 1)]),
        "split": ("Redistribution and use in source and binary forms, with or without modification,\nare permitted provided that the following conditions are met:", [("BSD", 0, 1)]),
        "spaced": ("Words.\nLicensed under\n\n\nCC BY 4.0.\n\nWords.", [("CC-BY-4.0", 1, 4)]),
        "within a line": ("Words.\nCopyright 2020 Example Authors. Released under the MIT License. All rights reserved.", [("MIT", 1, 1)]),
        "two in a line": ("/* Licensed under CC BY 4.0. */ x = 1 /* Released under the MIT License. */", [("CC-BY-4.0", 0, 0), ("MIT", 0, 0)]),
        "one long line": (f"{prose(1, 90)} {' '.join(TEMPLATES['MIT'][0].split())} {prose(2, 90)}", [("MIT", 0, 0)]),
        "with a condition": (f"{TEMPLATES['BSD'][0]}: 1. Redistributions of source code must retain the above copyright notice.", [("BSD", 0, 1)]),
        "talk": ("The licence of the town was under review by the general public.", []),
    }
    df = spark.createDataFrame([(k, t) for k, (t, _) in texts.items()], "name string, text string")
    for r in df.select("name", licenses_in("text").alias("m")).collect():
        assert [(m.license, m.first_line, m.last_line) for m in r.m] == texts[r.name][1]
        assert all(0.8 <= m.score <= 1 for m in r.m)
    assert all(r.m == [] for r in odd_docs.select(licenses_in("text").alias("m")).collect())


def test_licenses_of_one_family_are_told_apart(spark):
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    more = " This {} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {} for more details."
    texts = {
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "Licensed under the GNU GPL v3.": ["GPL-3.0"],
        "Licensed under the GNU Affero General Public License, version 3.": ["AGPL-3.0"],
        "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
        "Licensed under CC BY-ND 3.0.": ["CC-BY-ND-3.0"],
        "Released under CC0 1.0.": ["CC0-1.0"],
        "Distributed under the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
        "Licensed under the Apache License, Version 1.1.": [],
        "Licensed under CC BY 9.0.": [],
    }
    for name, title, version, thing in (
        ("GPL-2.0", "General Public License", "2", "program"),
        ("GPL-3.0", "General Public License", "3", "program"),
        ("LGPL-2.1", "Lesser General Public License", "2.1", "library"),
    ):
        texts[f"This {thing} is free software; {gnu.format(title, version)}{more.format(thing, title)}"] = [name]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select("text", licenses_in("text")["license"].alias("found"))
    assert {r.text: r.found for r in df.collect()} == texts


def test_rules_count_like_a_plain_loop():
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choices(["a", "b", "c ", " ", "\n", "#", "é ", "\x0b", "\xa0"], k=rng.randint(0, 60)))
        words = text.translate({ord(c): " " for c in line_quality.SPACES}).split(" ")
        words = [w for w in words if w]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip(line_quality.SPACES)]
        want = (len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(inside))
        assert line_quality.count_text(text) == want, repr(text)


def test_documents_of_boilerplate_are_rejected(spark, odd_docs, no_docs):
    notice = prose(99, 60)
    rows = [(i, f"{notice}\n{prose(i, 200 if i < 8 else 5)}", "h") for i in range(12)]
    rows += [(100 + i, prose(50, 80), "h") for i in range(9)]  # copies of one text are no boilerplate
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = {r.doc_id for r in line_quality.check_documents(docs, max_docs=5).filter("kept").collect()}
    assert kept == {*range(8), *range(100, 109)}
    bad = line_quality.boilerplate_lines(docs, max_docs=5).select(F.col("content").alias("c"), "hashes")
    cleaned = docs.join(bad, F.xxhash64("text") == F.col("c"), "left").select("doc_id", line_quality.without_lines("text", "hashes").alias("t"))
    assert {r.doc_id: r.t for r in cleaned.collect()}[0] == prose(0, 200)
    odd = line_quality.check_documents(odd_docs)
    assert odd.count() == odd_docs.count() and odd.filter("kept is null").count() == 0
    assert line_quality.check_documents(no_docs).collect() == []


def test_boilerplate_is_found_on_small_and_large_hosts(spark):
    menus = {"small": prose(98, 60), "large": prose(99, 60)}
    rows = [(f"{h} menu {i}", f"{menus[h]}\n{prose(i, 5)}", h) for h in menus for i in range(25)]
    rows += [(f"{h} both {i}", f"{menus[h]}\n{prose(i, 200)}", h) for h in menus for i in range(5)]
    rows += [(f"{h} clean {i}", prose(1000 + i, 60), h) for h, n in (("small", 20), ("large", 4000)) for i in range(n)]
    rows += [(f"near copy {i}", f"{prose(97, 80)}\n{prose(i, 5)}", "small") for i in range(15)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string")
    checked = line_quality.check_documents(docs).filter("not base_failed and not kept").collect()
    assert {r.doc_id for r in checked} == {f"{h} menu {i}" for h in menus for i in range(25)}


# ------------------------------------------------------------- deduplication


def test_repeated_passages_stay_once(spark, odd_docs, no_docs):
    passage = prose(7, 60)
    short = "\n".join(prose(i, 4) for i in range(20, 40))
    rows = [(i, f"{prose(100 + i, 12)}\n{passage}\n{prose(200 + i, 12)}", i) for i in range(5)]
    rows += [(10 + i, f"{prose(300 + i, 8)}\n{short}\n{prose(400 + i, 8)}", i) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, hash int")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(docs).collect()}
    given = {r[0]: r[1] for r in rows}
    assert got[0] == given[0] and got[10] == given[10]
    for i in range(1, 5):
        assert got[i] == f"{prose(100 + i, 12)}\n{prose(200 + i, 12)}"
    for i in (11, 12):
        assert got[i] == f"{prose(300 + i - 10, 8)}\n{prose(400 + i - 10, 8)}"
    odd = line_dedup.remove_repeated_passages(odd_docs)
    assert Counter((r.doc_id, r.text) for r in odd.collect()) == Counter((r.doc_id, r.text) for r in odd_docs.collect())
    assert odd.columns == [*odd_docs.columns, "removed_chunks"]
    assert line_dedup.remove_repeated_passages(no_docs).collect() == []


def test_only_repeats_as_long_as_a_passage_go(spark):
    two_lines, phrase = f"{prose(1, 20)}\n{prose(2, 45)}", f"{prose(3, 4)}\n{prose(4, 5)}"
    rows = [(i, f"{prose(100 + i, 55)}\n{two_lines}\n{prose(200 + i, 55)}\n{phrase}") for i in range(4)]
    rows.append((9, f"{phrase}\n\n{prose(5, 55)}"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(docs).collect()}
    assert got.pop(0) == rows[0][1] and got.pop(9) == rows[4][1]
    assert got == {i: f"{prose(100 + i, 55)}\n{prose(200 + i, 55)}\n{phrase}" for i in range(1, 4)}


def test_passages_of_a_few_short_lines_go_whole(spark):
    rows, left = [], {}
    for n in range(2, 7):
        passage = [prose(1000 * n + k, 60 // n) for k in range(n)]
        for i in range(10):
            before, after = prose(100 * n + i, 6 + i), prose(100 * n + 50 + i, 9)
            gap = "\n\n" if i % 3 == 2 else "\n"
            rows.append((100 * n + i, f"{before}\n{gap.join(passage)}\n{after}"))
            left[100 * n + i] = f"{before}\n{after}" if i else rows[-1][1]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    assert {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(docs).collect()} == left


@pytest.mark.parametrize("compared", [8, 32])
def test_close_fingerprints_are_connected(spark, scratch_dir, compared):
    rng = random.Random(3)
    points = set()
    for _ in range(8):
        centre = rng.getrandbits(64)
        for _ in range(40):
            flipped = centre
            for _ in range(rng.randint(0, 5)):
                flipped ^= 1 << rng.randrange(64)
            points.add(flipped - (1 << 64) * (flipped >> 63))
    parent = {p: p for p in points}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in points:
        for b in points:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                parent[max(root(a), root(b))] = min(root(a), root(b))
    prints = spark.createDataFrame([(p,) for p in points], "fp bigint")
    reach = simhash.smallest_reachable(simhash.close_pairs(prints, 2, compared=compared), scratch_dir)
    got = {r.id: r.component for r in reach.collect()}
    assert all(got.get(p, p) == root(p) for p in points)


def test_fingerprint_is_the_majority_of_each_bit():
    for text in ["", " \n", "One", "a B", "a b c", "a b a b a b", "Ça  VA\tbien\n\nça va", "x\u00a0y z \u2003 w", prose(3, 400)]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text) % 2**64 == want


def test_repeated_rows_and_shared_keys_leave_one_document(spark):
    rows = [(1, prose(5, 300)), (1, prose(5, 300)), (1, prose(6, 300)), (None, prose(7, 300)), (None, prose(7, 300)), (2, prose(6, 300))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("place", F.map_from_arrays(F.array("text"), F.array("text")))
    kept = simhash.keep_first(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, rows[0][1]), (1, rows[2][1]), (0, rows[3][1])])


def test_one_document_of_each_group_stays(spark, odd_docs, no_docs):
    assert simhash.simhash("Ab c") == spark.sql("select xxhash64('ab c') x").first().x
    rows = [(i, prose(5, 300), 1) for i in (9, 4, 7)] + [(20, prose(6, 300), 1), (21, prose(8, 300), 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component int")
    assert {r.doc_id for r in simhash.keep_first(docs).collect()} == {4, 20, 21}
    groups = simhash.near_duplicate_groups(odd_docs).collect()
    assert {r.component for r in groups if r.fingerprint == 0} == {2} and len(groups) == odd_docs.count()
    kept = simhash.keep_first(odd_docs)
    assert kept.columns == odd_docs.columns and kept.filter("text = 'no id'").count() == 1 and kept.filter("doc_id = 4").count() == 1
    assert simhash.keep_first(no_docs).collect() == []


# ----------------------------------------------------------- chat and vectors


def test_conversations_are_read_back(spark):
    tricky = ["<|end|>", "<\\|turn|>", "a<", "\\", "<\\\\|", "", None, "é😀 <|says|>x"]
    rows = [(c, t, r, x) for c in (1, None) for t, (r, x) in enumerate([("user", tricky[i % 8]) if i % 2 else ("assistant", tricky[i % 8]) for i in range(9)])]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").withColumn("parts", chat.text_part("text"))
    made = chat.format_conversations(turns).select("conv_id", chat.read_turns("formatted").alias("t"), chat.learned_text("formatted", "spans").alias("l"))
    got = {r.conv_id: r for r in made.collect()}
    for c in (1, None):
        own = [(r, x or "") for k, _, r, x in rows if k == c]
        assert [(t.role, t.text) for t in got[c].t] == own
        assert got[c].l == "".join(x for r, x in own if r == "assistant")


def test_attachments_become_placeholders(spark):
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "a.png", 56, 29, None, None), ("audio", None, "b.wav", None, None, 1.5, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id int, turn int, role string, parts array<{chat.PART}>")
    r = chat.format_conversations(turns).first()
    assert r.formatted == "<|turn|>user<|says|>see <|image|><|audio|><|end|><|turn|>assistant<|says|><|end|>"
    assert [(a.turn, a.part, a.kind, a.ref, a.tokens) for a in r.attachments] == [(0, 1, "image", "a.png", 4), (0, 2, "audio", "b.wav", 38)]
    assert r.expanded_tokens == 42


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1500, 16))
    x[100:400] = x[3]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [1.0]), (None, x[0].tolist()), rows[50]]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    got: dict[int, list] = {}
    for r in neighbours.nearest(df, "vec_id % 50 = 0").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = total = 0
    for q in range(0, 1500, 50):
        near = np.round(unit @ unit[q], 12)
        near[q] = -2
        want = np.lexsort((np.arange(1500), -near))[:5]
        hits += len({i for i, _ in got[q]} & set(want.tolist()))
        total += 5
        assert all(abs(s - unit[i] @ unit[q]) < 1e-12 for i, s in got[q])
    assert set(got) == set(range(0, 1500, 50)) and hits / total >= 0.9
    assert neighbours.nearest(df.limit(0), "vec_id = 1").collect() == []


def test_tokenizer_folder_can_be_given():
    assert tokenizer_file("word_bpe_49k.json", os.environ["TOKENIZER_DIR"])
