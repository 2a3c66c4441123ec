"""Spelling variants against brute force. All words are made up."""

from __future__ import annotations

import random
from collections import Counter

from martworks.llm.spelling import document_words, group_variants


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :]


def expected(words: list[str | None]) -> set[tuple]:
    n = {w: k for w, k in Counter(words).items() if w and len(w) >= 7 and k >= 2}
    rows = {}
    for w in n:
        others = [x for x in n if near(w, x)]
        form = min(others, key=lambda x: (-n[x], x), default=None)
        rows[w] = form if form and n[form] >= 10 * n[w] else None, len(others)

    def root(w: str) -> str:
        return root(rows[w][0]) if rows[w][0] else w

    return {(w, form, root(w), n[w], k, form and n[form]) for w, (form, k) in rows.items()}


def test_variants_equal_brute_force(spark):
    rng = random.Random(7)
    words: list[str | None] = [None, "", "short", "twoonly", "twoonly"]
    for base in ["".join(rng.choices("aeinrt", k=k)) for k in range(7, 15) for _ in range(6)] + ["über" * 2, "zzzzzzz", "x" * 4000]:
        words += [base] * rng.choice([20, 200])
        for _ in range(25):
            i, letter, kind = rng.randrange(len(base)), rng.choice("aeinrtéÉz"), rng.randrange(3)
            words += [base[:i] + ["", letter, letter + base[i]][kind] + base[i + 1 :]] * rng.choice([1, 2, 3, 20])
    # A chain of forms: each word stands for one ten times as frequent.
    words += ["chained"] * 2000 + ["chainex"] * 200 + ["chaiyex"] * 20 + ["chziyex"] * 2
    rng.shuffle(words)
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(3)
    want = expected(words)
    found = [tuple(r) for r in group_variants(table).collect()]
    assert set(found) == want and len(found) == len(want)
    assert ("chziyex", "chaiyex", "chained", 2, 1, 20) in want
    assert group_variants(table.limit(0)).isEmpty()


def test_words_of_documents(spark):
    rows = [(1, "Straße, ÉCOLEÉCOLE under_scored abcdefg123HIJKLMN short"), (2, None), (None, "y" * 300_000), (3, "")]
    found = document_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(0, "y" * 300_000), (1, "abcdefg"), (1, "hijklmn"), (1, "ÉcoleÉcole")]
    assert sorted((r["doc_id"] or 0, r["word"]) for r in found) == want
