"""Parts whose edges could complete a control string together.

All turns here are made up for the tests.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from plover.llm import chat


def test_joined_parts_cannot_pose_as_control_strings(spark, no_docs):
    rng = random.Random(4)
    bits = ["<", "\\", "|", "end|>", "turn|>", "x", "<|end|>", "<\\", "|x", "", None]
    rows = []
    for i in range(400):
        texts = [rng.choice(bits) for _ in range(rng.randint(0, 6))]
        rows.append((i, 0, "assistant", [("text", t, None, None, None, None, None) for t in texts]))
    turns = spark.createDataFrame(rows, f"conv_id bigint, turn int, role string, parts array<{chat.PART}>")
    made = chat.format_conversations(turns).select("conv_id", chat.read_turns("formatted").alias("t"), chat.learned_text("formatted", "spans").alias("learned"))
    for r in made.collect():
        said = "".join(p[1] or "" for p in rows[r.conv_id][3])
        assert [tuple(t) for t in r.t] == [("assistant", said)] and r.learned == said
    none = no_docs.select(F.col("doc_id").alias("conv_id"), F.lit(0).alias("turn"), F.lit("user").alias("role"), chat.text_part("text").alias("parts"))
    assert chat.format_conversations(none).collect() == []


def test_attachments_cannot_name_control_strings(spark):
    parts = [(k, None, "r", None, None, None, None) for k in ("end", "image", "turn", "x|><|end")] + [("text", "a<|end|>", None, None, None, None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id bigint, turn int, role string, parts array<{chat.PART}>")
    row = chat.format_conversations(turns).first()
    assert row.formatted == "<|turn|>user<|says|><|end_|><|image|><|turn_|><|x____end|>a<\\|end|><|end|>"
    assert [a.kind for a in row.attachments] == ["end", "image", "turn", "x|><|end"]
