"""Corpus operators against brute force and worked-out cases. All texts, pages and vectors are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from martworks.llm import embedding_links, exact_dedup, language, main_text, mixing, ngram_join, packing, quality, repeats, run_index, url_filter
from martworks.llm.page_layouts import labelled_pages

DOCS = "doc_id long, text string, lang string, source string, kept string, size int"
LONG = " ".join(f"w{i % 997}x{i}" for i in range(30_000))


def sentence(rng: random.Random, words: int, alphabet: str = "abcdefg") -> str:
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, nulls, empty, blank, short and very long texts; extra columns."""
    rng = random.Random(1)
    texts = [None, "", " \t\n", "one", "One", "two words", LONG, f" {LONG}"]
    for _ in range(12):
        words = sentence(rng, 120).split()
        texts += [" ".join(words)] * 2 + [" ".join(words).replace(" ", "\n")]
        for edits in (1, 3, 6, 9):
            changed = list(words)
            for i in rng.sample(range(120), edits):
                changed[i] = "EDIT"
            texts.append(" ".join(changed))
    shared = sentence(rng, 15)
    texts += [f"{sentence(rng, 20)} {shared} {sentence(rng, 9)} é" for _ in range(9)]
    rows = [(i * 3, t, "en", [None, "b", "a"][i % 3], "x", 1) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def groups(ids, linked) -> dict[int, int]:
    least = {i: i for i in ids}

    def top(i):
        while least[i] != i:
            i = least[i]
        return i

    for a, b in linked:
        a, b = top(a), top(b)
        least[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


def test_exact_duplicates(docs, texts):
    normal = {i: re.sub(r"[\x20\x09-\x0D]", "", t) for i, t in texts.items()}
    got = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs, salts=3).collect()}
    sizes = Counter(normal.values())
    for i, text in normal.items():
        keep = min((j for j in texts if normal[j] == text), key=lambda j: (-len(texts[j]), j))
        want = (keep, sizes[text], i == keep, hashlib.sha256(text.encode()).hexdigest())
        assert tuple(got[i])[1:] == want
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(sizes)
    assert exact_dedup.exact_duplicates(docs.limit(0)).isEmpty()


def test_ngram_groups(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    alike = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    want = groups(sets, alike)
    got = ngram_join.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), want[i]) for i in sets}
    assert len(got) == len(texts) and len(set(want.values())) < len(want)


def test_one_row_stays_whatever_the_ids(spark):
    rng = random.Random(6)
    a, b, c = (sentence(rng, 100) for _ in range(3))
    rows = [(None, a), (5, a), (5, a), (7, a), (None, b), (None, b), (5, c), (5, c), (None, f"{c} end"), (4, f"{c} End"), (None, ""), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    order = lambda found: sorted(map(tuple, found.collect()), key=str)
    exact = exact_dedup.drop_exact_duplicates(table)
    assert order(exact) in [sorted([(5, a), (None, b), (5, c), (None, f"{c} end"), (4, f"{c} End"), (None, t)], key=str) for t in ("", None)]
    for found in (exact, table):
        near = order(ngram_join.drop_near_duplicates(found))
        assert near in [sorted([(5, a), (None, b), (4, f"{c} End"), (None, t)], key=str) for t in ("", None)]


def test_columns_keep_their_names(spark):
    """Columns of documents that look like those that the operators add stay as they are."""
    text = " ".join(map(str, range(60)))
    rows = [(1, text, 7, 8, "a"), (2, text, 7, 8, "a"), (None, f"{text} end", 7, 8, "a"), (3, "other", 7, 8, "a")]
    for some in (rows, rows[:2] + rows[3:]):
        table = spark.createDataFrame(some, "doc_id long, text string, row int, _row int, component_id string")
        for drop in (exact_dedup.drop_exact_duplicates, ngram_join.drop_near_duplicates):
            found = drop(table)
            assert found.columns == table.columns and {tuple(r)[2:] for r in found.collect()} == {(7, 8, "a")}
            assert found.where("doc_id in (1, 3)").count() == 2


def test_words_of_texts_beyond_one_part(monkeypatch):
    whole = ngram_join.shingles(LONG)
    monkeypatch.setattr(ngram_join, "PART_BYTES", 1000)
    assert (ngram_join.shingles(LONG) == whole).all()
    assert len(ngram_join.shingles("y" * 5000)) == 1


@pytest.mark.parametrize(("indexed", "bucket"), [(repeats.INDEXED, repeats.BUCKET_BYTES), (2, 50_000)])
def test_repeats(docs, texts, indexed, bucket, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", bucket)
    seen, got = set(), {r["doc_id"]: r for r in repeats.remove_repeats(docs, indexed).collect()}
    assert len(got) == len(texts)
    for i in sorted(texts):
        raw = texts[i].encode()
        strings = [raw[k : k + 50] for k in range(len(raw) - 49)]
        gone = np.zeros(len(raw), bool)
        for k, s in enumerate(strings):
            if s in seen:
                gone[k : k + 50] = True
        seen.update(strings)
        assert got[i]["kept"] == np.frombuffer(raw, np.uint8)[~gone].tobytes()
        assert (got[i]["n_removed"], got[i]["n_spans"]) == (gone.sum(), (np.diff(np.concatenate(([0], gone))) == 1).sum())


@pytest.mark.parametrize("length", [50, 10])
@pytest.mark.parametrize("alphabet", ["a", "ab", "abcdefgh"])
def test_run_index_finds_the_first_owner_of_every_string(length, alphabet):
    rng = random.Random(length)
    base = "".join(rng.choices(alphabet, k=200)).encode()
    passages = [bytearray(base[i : i + rng.randint(50, 75)]) for i in rng.choices(range(120), k=90)]
    for passage in passages[::2]:
        passage[rng.randrange(50)] = rng.choice(b"\x00\xffab")
    lengths = np.array([len(p) for p in passages])
    text, starts = run_index.joined(np.frombuffer(b"".join(passages), np.uint8), lengths)
    known, first = 60, {}
    size = starts[known]
    index = run_index.RunIndex(text[:size], np.repeat(np.arange(known), lengths[:known] + 1), length)
    for owner, passage in enumerate(passages[:known]):
        for i in range(len(passage) - length + 1):
            first.setdefault(bytes(passage[i : i + length]), owner)
    found = index.first_owner(text, starts, lengths, 26)
    for passage, owners in zip(passages, found, strict=True):
        assert owners.tolist() == [first.get(bytes(passage[i : i + length]), -1) for i in range(26)]


def test_mixing(docs):
    assert mixing.source_targets([100, 100, 0, 800], [5, 2, 1, 5], 3) == pytest.approx([300, 200, 0, 500])
    rows = mixing.mixing_plan(docs).collect()
    assert len(rows) == docs.count() and rows == mixing.mixing_plan(docs).collect()
    assert all(r["taken"] == r["size"] * r["copies"] and 0 <= r["copies"] <= 3 for r in rows)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in rows)
    assert mixing.mixing_plan(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("ids", [True, False])
def test_each_source_comes_near_its_target(spark, ids):
    rng = random.Random(6)
    rows = [(i if ids else None, f"{i} " + "word " * int(rng.paretovariate(1.2) * 40 % 1500), f"s{i % 5}") for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, "none"), (901, "", "none")], "doc_id long, text string, source string")
    plan = mixing.mixing_plan(docs)
    totals = plan.where("size > 0").groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.max("size").alias("most")).collect()
    assert len(totals) == 5 and all(abs(r["taken"] - r["target"]) <= 1.5 * r["most"] for r in totals)
    assert plan.where("size = 0").agg(F.sum("taken"), F.count("*")).first()[:] == (0, 2)
    chosen = [r["copies"] for r in plan.where("target < source_size").collect()]
    assert {0, 1} == set(chosen)


def test_rows_without_ids_are_packed_apart(spark):
    docs = spark.createDataFrame([(None, f"text number {i}") for i in range(200)], "doc_id long, text string")
    packs = packing.pack_documents(docs, {8: 8.0, 16: 16.0}, group_pieces=20).collect()
    assert sum(p["used"] for p in packs) == 600
    assert packing.pack_documents(docs.limit(0)).isEmpty()


def test_packing_holds_every_word_once(docs, texts):
    packs = packing.pack_documents(docs, group_pieces=20).collect()
    found = sorted(x for p in packs for x in zip(p["doc_ids"], p["starts"], p["lengths"], strict=True))
    at = Counter()
    for doc, start, length in found:
        assert start == at[doc]
        at[doc] += length
    assert at == {i: len(t.split()) for i, t in texts.items() if t.split()}
    for p in packs:
        assert p["used"] == sum(p["lengths"]) <= p["capacity"]
        assert p["capacity"] == min(c for c in packing.COSTS if c >= p["used"])


def test_languages(spark):
    rng = random.Random(2)
    letters = {"aa": "abcdefgh", "bb": "mnopqrst", "cc": "uvwxyzäö"}
    words = {k: sentence(rng, 50, v).split() for k, v in letters.items()}
    rows = [(i, " ".join(rng.choices(words[k], k=60)), k) for i, k in enumerate(list(letters) * 40)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.learn_dictionaries(known, F.col("doc_id") % 4 != 0)
    odd = spark.createDataFrame([(900, None, "aa"), (901, "12 !", "aa"), (902, "", None), (903, "½ ² Ⅷ", None)], known.schema)
    got = {r["doc_id"]: r for r in language.identify_languages(known.union(odd), found).collect()}
    assert sum(got[i]["lang_pred"] == k for i, _, k in rows if i % 4 == 0) == 30
    assert {got[i]["lang_pred"] for i in (900, 901, 902, 903)} == {"und"}
    assert language.identify_languages(known.limit(0), found).isEmpty()
    assert language.learn_dictionaries(known.limit(0), F.lit(True)) == {}


def test_quality_of_held_out_texts(spark):
    rng = random.Random(3)
    good = {i: i % 5 > 0 for i in range(400)}
    rows = [(i, sentence(rng, 80) if ok else "buy!! now!! " * rng.randint(20, 60)) for i, ok in good.items()]
    known = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(ok)) for i, ok in good.items() if i % 3], "doc_id long, quality int")
    model = quality.learn_quality(known, labels, F.col("doc_id") % 7 != 0)
    got = {r["doc_id"]: r for r in quality.score_quality(known, model).collect()}
    assert all(got[i]["predicted"] == ok for i, ok in good.items() if i % 7 == 0)
    assert len(got) == 402 and all(0 <= r["score"] <= 1 for r in got.values())
    nothing = quality.learn_quality(known, labels.limit(0), F.lit(True))
    assert quality.keep_good(known, nothing).count() == 402


def test_embeddings(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(12, 16))
    vectors = [(base[rng.integers(12)] + rng.normal(size=16) * rng.choice([0, 0.05, 0.12])).tolist() for _ in range(150)]
    rows = [(i, v, i % 3) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, vectors[0], None), (904, [1.0, None], 1), (905, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    x = np.array(vectors)
    cosine = x @ x.T / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(x, axis=1))
    links = [(a, b) for a in range(150) for b in range(a + 1, 150) if a % 3 == b % 3 and cosine[a, b] >= 0.98]
    count, want = Counter(i for pair in links for i in pair), groups([r[0] for r in rows + odd], links)
    got = embedding_links.embedding_duplicates(table, tile=10).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == {i: (count[i], want[i]) for i in want}
    assert len(got) == 156 and links


def test_main_text():
    model = main_text.learn_main_text(labelled_pages())
    page = """<html><head><title>x</title><script>var a="<p>no</p>"</script></head><body><nav><a href=/>Home</a></nav>
      <div class="ad">Buy</div><article><h1>Tom &amp; Ann</h1><p>First <b>bold</b><br>line<p>Second &lt;one&gt;
      <div class="ad">Buy now</div></article><div class="comments"><p>Nice post</p></div><footer>&copy; us</footer>"""
    assert main_text.main_text(page, model) == "Tom & Ann\n\nFirst bold line\n\nSecond <one>"
    assert [main_text.main_text(h, model) for h in (None, "", "<p", "<!-- x")] == [""] * 4


STORY = "Something happened in town today, and many people came to see it for themselves. " * 3


@pytest.mark.parametrize(
    "page",
    [
        "<body><h1>Tom</h1><p>{0}</p><p>{0}</p></body>",
        "<html><body><nav><a href=/>Home</a></nav><h1>Tom</h1><p>{0}<p>{0}<footer>&copy; us</footer></body></html>",
        "<h1>Tom</h1><p>{0}</p><div class=ad>Buy</div><p>{0}</p>",
    ],
)
def test_main_text_that_stands_straight_in_the_page(page):
    model = main_text.learn_main_text(labelled_pages())
    assert main_text.main_text(page.format(STORY), model) == "\n\n".join(["Tom", STORY.strip(), STORY.strip()])
    assert main_text.main_text(f"<p>{STORY}</p>", model) == STORY.strip()


def test_main_text_of_a_table_of_pages(spark):
    rows = [(1, "u", f"<article><h1>Tom</h1><p>{STORY}</p></article>"), (2, None, None), (None, "v", ""), (4, "w", "<div>" * 20_000 + STORY)]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string")
    got = main_text.extract_main_text(pages).collect()
    story = "Tom\n\n" + STORY.strip()
    assert [tuple(r) for r in got if r["page_id"] != 4] == [(1, "u", story, len(story)), (2, None, "", 0), (None, "v", "", 0), (1, "u", story, len(story))]
    assert len(got) == 5 and main_text.extract_main_text(pages.limit(0)).isEmpty()


@pytest.mark.parametrize("start", ["<body>", "", "<body><img src=a>", "<noscript><link href=a></noscript><body>", "<template><p>no</p></template>"])
def test_main_text_of_pages_that_leave_out_the_end_of_the_head(start):
    model = main_text.learn_main_text(labelled_pages())
    page = f"<!doctype html><html><head><meta charset=utf-8><title>x</title><style>p {{}}</style>{start}<article><h1>Tom</h1><p>First line<p>Second"
    assert main_text.main_text(page, model) == "Tom\n\nFirst line\n\nSecond"


def test_text_and_inline_elements_end_a_head():
    for start in ("Some text", "<b>Some</b> text", "<br>Some text"):
        assert [t for t in main_text.page_tree(f"<head><title>x</title>\n{start}").text if t] == ["Some text"]


def test_urls(spark):
    names = ["http://casino-%d.example.com/a?x=1", "https://site%d.example.com/en/1", "http://a%d.Example.NET/en/2#t"]
    rows = [(i, names[i % 3] % i) for i in range(90)] + [(900, None), (901, "no address"), (902, "http://x.net")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    labelled = pages.select("url", url_filter.label_by_host_words(url_filter.host_and_path("url")[0]).alias("label"))
    got = {r["page_id"]: r for r in url_filter.filter_urls(pages, labelled).collect()}
    assert tuple(got[2])[1:] == ("a2.example.net", "/en/2", "example.net/en/", "allow")
    assert [got[i]["verdict"] for i in (0, 1, 3, 4)] == ["block", "allow"] * 2
    assert {tuple(got[i])[1:4] for i in (900, 901)} == {("", "", None)} and got[902]["rule"] is None
    assert url_filter.filter_urls(pages, labelled.limit(0)).where("verdict = 'allow'").count() > 0


@pytest.mark.parametrize("broadcast", [url_filter.BROADCAST_SUFFIXES, 0])
def test_urls_are_judged_by_all_labelled_addresses_of_their_suffix(spark, broadcast, monkeypatch):
    monkeypatch.setattr(url_filter, "BROADCAST_SUFFIXES", broadcast)
    bad = random.Random(5).choices([0, 1], k=400)
    rows = [(i, f"http://www.site{i % 400 + 100}.com/{i // 400 + 10}", bad[i % 400]) for i in range(8000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, label int")
    found = url_filter.filter_urls(pages, pages.select("url", "label"), fit_rows=150).collect()
    assert {r["page_id"]: r["verdict"] == "block" for r in found} == {i: b == 1 for i, _, b in rows}
