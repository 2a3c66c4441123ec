"""Near-duplicate documents by the Jaccard similarity of their word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martworks.llm.components import connected_components
from martworks.llm.scratch import numbered, written

NGRAM = 5
#: Two documents are alike when 100 times the shared n-grams reach this many times all their n-grams.
PERCENT = 80
#: Frequencies are counted in so many slots, by hash. They order the n-grams; they never decide a match.
SLOT_BITS, SLICES = 20, 256
#: Parts into which the order of n-grams is cut.
FRAGMENTS = 8
#: Longer texts are hashed in parts of about so many bytes.
PART_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE, PART_BYTES + 1), _powers(pow(_BASE, -1, 1 << 64), PART_BYTES + 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word of a lower-cased text, given as bytes."""
    if len(text) > PART_BYTES:
        blanks = np.flatnonzero(_BLANK[text])
        cuts = [0]
        while len(text) - cuts[-1] > PART_BYTES:
            i = np.searchsorted(blanks, cuts[-1] + PART_BYTES) - 1
            if i < 0 or blanks[i] <= cuts[-1]:
                break
            cuts.append(int(blanks[i]))
        if len(cuts) > 1:
            return np.concatenate([word_hashes(text[a:b]) for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)])
        up, down = _powers(_BASE, len(text)), _powers(pow(_BASE, -1, 1 << 64), len(text))
    else:
        up, down = _UP, _DOWN
    edge = np.diff(np.concatenate(([True], _BLANK[text], [True])).view(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text + np.uint64(1)) * up[: len(text)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def shingles(text: str | None, size: int = NGRAM) -> np.ndarray:
    """The distinct word n-grams of a text as sorted 64-bit hashes.

    A-Z are lower-cased and words stand between ASCII white space. A shorter
    text has its whole sequence of words as its only n-gram; one without
    words has none.
    """
    words = word_hashes(_LOWER[np.frombuffer((text or "").encode(), np.uint8)])
    if not len(words):
        return words
    width = min(size, len(words))
    found = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        found = found * np.uint64(_BASE) + words[k : len(words) - width + 1 + k]
    return np.unique(mixed(found))


def _profiles(docs: DataFrame) -> DataFrame:
    """One row per document with the size and a digest of its n-gram set; rows with ``slice`` hold slot counts."""
    names = ["doc_id", "n_shingles", "digest", "digest2", "slice", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, waiting, n_waiting = np.zeros(1 << SLOT_BITS, np.int64), [], 0
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = shingles(text.as_py())
                spread = mixed(found + np.uint64(1))
                rows.append((len(found), found.sum(dtype=np.uint64).astype(np.int64), spread.sum(dtype=np.uint64).astype(np.int64)))
                waiting.append((found & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64))
                n_waiting += len(found)
                if n_waiting > 1 << SLOT_BITS:
                    slots += np.bincount(np.concatenate(waiting), minlength=len(slots))
                    waiting, n_waiting = [], 0
            columns = list(zip(*rows, strict=True)) if rows else [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns), pa.nulls(len(rows), pa.int32()), pa.nulls(len(rows), pa.binary())],
                names=names,
            )
        if waiting:
            slots += np.bincount(np.concatenate(waiting), minlength=len(slots))
        if slots.any():
            parts = [p.tobytes() for p in slots.astype(np.uint32).reshape(SLICES, -1)]
            nothing = pa.nulls(SLICES, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [nothing, nothing, nothing, nothing, pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], names=names
            )

    schema = "doc_id long, n_shingles long, digest long, digest2 long, slice int, counts binary"
    return docs.mapInArrow(run, schema)


def _slot_levels(profiles: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How frequent the n-grams of each slot are, on a log scale below 128, and how many n-grams each level has."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch.column("slice").to_pylist(), batch.column("counts"), strict=True):
                part = np.frombuffer(counts.as_py(), np.uint32).astype(np.int64)
                sums[at] = sums[at] + part if at in sums else part
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], names=["slice", "counts"]
        )

    slices = profiles.where("slice is not null").select("slice", "counts").repartition("slice")
    counts = np.zeros((SLICES, (1 << SLOT_BITS) // SLICES), np.int64)
    for row in slices.mapInArrow(add, "slice int, counts binary").collect():
        counts[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    levels = np.minimum(127, np.log2(1 + counts.ravel()) * 4).astype(np.uint8)
    return levels, np.bincount(levels, weights=counts.ravel(), minlength=128)


def _fragment_starts(per_level: np.ndarray, fragments: int) -> np.ndarray:
    """Values that cut the ordered n-grams into parts of about equal number."""
    total = np.concatenate(([0.0], np.cumsum(per_level)))
    wanted = total[-1] * np.arange(1, fragments) / fragments
    level = np.searchsorted(total, wanted, "right") - 1
    return np.array([(int(k) << 56) + int((w - total[k]) / max(1.0, per_level[k]) * (1 << 56)) for k, w in zip(level.clip(0, 127), wanted, strict=True)], np.int64)


def _ordered(text: str | None, levels: np.ndarray) -> np.ndarray:
    """A text's n-grams in the global order, rare ones first: the level stands in the top bits."""
    found = shingles(text)
    rank = levels[(found & np.uint64(len(levels) - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(56)
    return np.sort((rank | (found >> np.uint64(8))).astype(np.int64))


def _rarest(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """For each document the rarest n-grams, of which two documents that are alike share at least one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [_ordered(t.as_py(), levels) for t in batch.column("text")]
            rare = [s[: len(s) - (PERCENT * len(s) + 99) // 100 + 1] if len(s) else s for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(rare, pa.list_(pa.int64()))],
                names=["doc", "size", "rare"],
            )

    return docs.mapInArrow(run, "doc long, size long, rare array<long>")


def parities(grams: np.ndarray) -> np.ndarray:
    """For each of a power of two of cells, at least four per n-gram, whether it holds an odd number of them."""
    cells = 1 << max(6, (4 * len(grams) - 1).bit_length())
    return (np.bincount(grams & (cells - 1), minlength=cells) & 1).astype(np.uint8)


def least_difference(a: bytes, b: bytes) -> int:
    """N-grams that at least are in only one of two sets: each changes the parity of one cell.

    Of sets with different numbers of cells, the larger one's are combined.
    """
    a, b = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    return int(np.bitwise_count(a ^ np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0)).sum())


def _of_ends(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The documents that occur in ``pairs``."""
    ends = pairs.select(F.col("a").alias("end")).union(pairs.select("b")).distinct()
    return docs.join(ends, docs["doc_id"] == ends["end"], "left_semi")


def _sketched(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """``docs`` with the size of each n-gram set and the parities of its cells."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [_ordered(t.as_py(), levels) for t in batch.column("text")]
            bits = [np.packbits(parities(s), bitorder="little").tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text"), pa.array([len(s) for s in sets], pa.int64()), pa.array(bits, pa.binary())],
                names=["doc_id", "text", "size", "bits"],
            )

    return docs.mapInArrow(sketch, "doc_id long, text string, size long, bits binary")


def _possibly_alike(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` without those whose sets differ too much by the parities of their cells."""

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ = [least_difference(x.as_py(), y.as_py()) for x, y in zip(batch.column("bits_a"), batch.column("bits_b"), strict=True)]
            sizes = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
            fits = (100 + PERCENT) * np.array(differ, np.int64) <= (100 - PERCENT) * sizes
            yield batch.select(["a", "b"]).filter(pa.array(fits))

    sketches = docs.select("doc_id", "size", "bits")
    both = pairs.join(sketches.toDF("b", "size_b", "bits_b"), "b").join(sketches.toDF("a", "size_a", "bits_a"), "a")
    return written(both.mapInArrow(close, "a long, b long"))


def _alike(docs: DataFrame, pairs: DataFrame, levels: np.ndarray, starts: np.ndarray) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) that are alike.

    The n-grams of the paired documents are cut into the fragments of the
    global order. Each fragment of a pair is compared apart from the others,
    and the partial overlaps are summed per pair.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                found = _ordered(text.as_py(), levels)
                parts = np.split(found, np.searchsorted(found, starts))
                rows += [(doc, len(found), k, part) for k, part in enumerate(parts) if len(part)]
            columns = list(zip(*rows, strict=True)) if rows else [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc", "size", "fragment", "grams"]
            )

    pairs = _possibly_alike(docs, pairs)
    segments = _of_ends(docs.select("doc_id", "text"), pairs).mapInArrow(cut, "doc long, size long, fragment int, grams array<long>")
    of_a = segments.toDF("a", "size_a", "fragment", "grams_a")
    of_b = segments.toDF("b", "size_b", "fragment", "grams_b")
    overlaps = (
        pairs.join(of_b, "b")
        .join(of_a, ["a", "fragment"])
        .select("a", "b", "size_a", "size_b", F.size(F.array_intersect("grams_a", "grams_b")).alias("shared"))
    )
    shared = F.sum("shared").alias("shared")
    return (
        overlaps.groupBy("a", "b", "size_a", "size_b")
        .agg(shared)
        .where(100 * F.col("shared") >= PERCENT * (F.col("size_a") + F.col("size_b") - F.col("shared")))
        .select("a", "b")
    )


def _can_reach(shared: Column, size_a: Column, size_b: Column) -> Column:
    """Whether two sets can be alike that have ``shared`` of their rarest n-grams in common.

    What they share beyond these lies in the rest of one of them, which holds
    less than ``PERCENT`` of its n-grams.
    """
    rest = F.greatest(*(F.ceil(PERCENT * n / 100) - 1 for n in (size_a, size_b)))
    return (100 + PERCENT) * (shared + rest) >= PERCENT * (size_a + size_b)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents (``doc_id``, ``text``) that are linked by n-gram similarity.

    Documents with the same n-grams are one from the start. The others are
    compared where they share enough of their rarest n-grams: first each with
    one hub, a document whose own are shared most widely, which joins
    groups of near copies without pairing all their members; then every pair
    that is still in different groups and can reach the threshold. So no link
    between groups is missed.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    linked id, one row per input row. Documents without words are linked with
    nothing; rows that repeat an id count as that one document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    profiles = written(_profiles(docs))
    sets = profiles.where("slice is null").select("doc_id", "n_shingles", "digest", "digest2")
    levels, per_level = _slot_levels(profiles)
    starts = _fragment_starts(per_level, FRAGMENTS)

    same = ["n_shingles", "digest", "digest2"]
    firsts = written(sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id")))
    rare = _rarest(docs, levels).join(firsts, F.col("doc") == F.col("first_id"), "left_semi")
    grams = rare.select("doc", "size", F.posexplode("rare").alias("at", "gram"))
    by_gram = Window.partitionBy("gram")
    shared = written(grams.withColumn("holders", F.count("*").over(by_gram)).where("holders > 1"))
    central = written(shared.groupBy("doc").agg(F.sum("holders").alias("weight")))
    hub = F.max(F.struct("weight", -F.col("doc"), "doc", "size")).over(by_gram)
    hubs = (
        shared.join(central, "doc")
        .select("doc", "size", hub.alias("hub"))
        .where("hub.doc <> doc")
        .groupBy("doc", "size", "hub")
        .count()
        .where(_can_reach(F.col("count"), F.col("size"), F.col("hub.size")))
        .groupBy("doc")
        .agg(F.max_by("hub.doc", F.struct("count", "hub")).alias("hub"))
    )
    holders = shared.select("doc").distinct()
    docs = written(_sketched(docs.join(holders, docs["doc_id"] == holders["doc"], "left_semi"), levels))
    near = written(_alike(docs, written(hubs.select(F.col("hub").alias("a"), F.col("doc").alias("b"))), levels, starts))
    groups = written(connected_components(near))

    grouped = written(
        shared.join(groups, shared["doc"] == groups["node"], "left").select(
            "doc", "size", "at", "gram", F.coalesce("component_id", "doc").alias("group")
        )
    )
    # Of two documents that are alike, the smaller one has their first common n-gram among its first ninth,
    # and from there on both have as many n-grams left as they need to share.
    x, y = grouped.where((100 + PERCENT) * (F.col("size") - F.col("at")) >= 2 * PERCENT * F.col("size")).alias("x"), grouped.alias("y")
    smaller = F.expr("struct(x.size, x.doc) < struct(y.size, y.doc)")
    enough = (100 + PERCENT) * F.least(F.expr("x.size - x.at"), F.expr("y.size - y.at")) >= PERCENT * F.expr("x.size + y.size")
    open_pairs = x.join(y, F.expr("x.gram = y.gram and x.group <> y.group") & smaller & enough)
    open_pairs = written(open_pairs.select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b")).distinct())
    links = near.union(_alike(docs, open_pairs, levels, starts))
    groups = written(connected_components(links))

    placed = firsts.join(groups, firsts["first_id"] == groups["node"], "left").select(
        *same, F.coalesce("component_id", "first_id").alias("component_id")
    )
    return sets.join(written(placed), same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, one row (the smallest id, null last) of each group of near duplicates.

    Rows are compared whether their ids are null, repeated or neither. Of
    rows without words one stays for each id.
    """
    rows, row = numbered(docs)
    groups = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text")).withColumnRenamed("doc_id", row)
    wordless = F.col("n_shingles") == 0
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", row)).alias("first")
    kept = (
        rows.select(row, "doc_id")
        .join(groups, row)
        .groupBy(wordless, F.when(wordless, F.col("doc_id")).otherwise(F.col("component_id")))
        .agg(first)
        .select(f"first.{row}")
    )
    return rows.join(kept, row, "left_semi").drop(row)
