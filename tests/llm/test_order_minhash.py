"""Order-sensitive fingerprints. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from martworks.llm.order_minhash import fingerprint_documents, fingerprint_text, likeness


def test_likeness_follows_edits_and_order(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdef", k=5)) for _ in range(600)]
    halves = words[300:] + words[:300]
    backwards = words[::-1]
    changed = list(words)
    changed[100:110] = ["new"] * 10
    lines = "\n".join(["the same line comes again"] * 400)
    texts = {
        "base": " ".join(words), "copy": "\n".join(words), "changed": " ".join(changed), "halves": " ".join(halves),
        "backwards": " ".join(backwards), "null": None, "empty": "", "blank": " \t\n", "word": "word", "lines": lines,
        "more lines": f"{lines}\nend", "long": "x" * 2_000_000, "pair": "\U0001f600 é",
    }
    docs = spark.createDataFrame([(k, v, "extra") for k, v in texts.items()], "name string, text string, fingerprint string")
    found = fingerprint_documents(docs)
    assert found.columns == docs.columns
    a, b = found.select("name", F.col("fingerprint").alias("a")), found.select(F.col("name").alias("other"), F.col("fingerprint").alias("b"))
    near = {(r[0], r[1]): r[2] for r in a.join(b, F.lit(True)).select("name", "other", likeness("a", "b")).collect()}
    assert all(near[x, x] == 1 for x in texts)
    assert near["base", "copy"] == 1 and near["null", "empty"] == near["null", "blank"] == 1
    assert near["base", "changed"] > 0.8 and near["base", "backwards"] == 0
    # Nearly all k-mers stay when the halves change places, but half of the pairs change their order.
    assert 0.2 < near["base", "halves"] < 0.8
    assert near["base", "lines"] == near["null", "word"] == 0 and near["lines", "more lines"] > 0.8
    shown = {r[0]: r[1] for r in found.select("name", fingerprint_text("fingerprint")).collect()}
    assert shown["null"] == " ".join("-" * 32) and len(shown["base"]) == 32 * 9 - 1
    assert fingerprint_documents(docs.limit(0)).isEmpty()
