"""Removal of long passages that an earlier document already has.

Texts are cut where their content says so, which brings equal passages of
different documents together. Where they differ only in part, a run-length
Burrows-Wheeler index over them tells how far each matches earlier ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.llm.ngram_join import mixed
from martworks.llm.run_index import RunIndex, joined
from martworks.llm.scratch import written

#: Passages of so many bytes count as repeated.
LENGTH = 50
#: Of the strings of this length within a passage, the one with the least hash is its anchor.
#: Shorter ones make fewer spans to shuffle, but unrelated texts share more of them.
ANCHOR = 24
#: Passages with one anchor that follow each other form a span of at most so many.
SPAN = LENGTH - ANCHOR + 1
#: An index holds about so many spans.
INDEXED = 20_000
#: The spans of about so many bytes of text are compared at a time.
BUCKET_BYTES = 16 << 20
#: Texts are cut in pieces of about so many bytes, which bounds the memory of a task.
PIECE_BYTES = 4 << 20
PACKED = ("docs", "starts", "counts", "anchors", "contents")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def string_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every string of ``length`` bytes, by joining those of half the length."""
    if len(text) < length:
        return np.zeros(0, np.uint64)
    if length == 1:
        return mixed(text.astype(np.uint64) + np.uint64(1))
    half = string_hashes(text, length // 2)
    n = len(text) - length + 1
    joined = mixed(half[:n] * _BASE + half[length // 2 : length // 2 + n])
    return joined if length % 2 == 0 else mixed(joined * _BASE + text[length - 1 :])


def spans(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The passages of a text in spans: first start, number, common anchor and a hash of all their bytes.

    Equal passages have equal anchors wherever they stand, so a passage can
    only repeat in spans with its anchor.
    """
    raw = np.frombuffer(text, np.uint8)
    if len(raw) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    strings = string_hashes(raw, ANCHOR)
    least, width = strings, 1
    while width < SPAN:
        step = min(width, SPAN - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    begins = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    sizes = np.diff(np.append(begins, len(least)))
    parts = -(-sizes // SPAN)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(begins, parts) + SPAN * nth
    counts = np.minimum(np.repeat(sizes, parts) - SPAN * nth, SPAN)
    content, last = counts.astype(np.uint64), starts + counts - 1 + LENGTH - ANCHOR
    for offset in range(0, SPAN + LENGTH - 1, ANCHOR):
        content = mixed(content * _BASE + strings[np.minimum(starts + offset, last)])
    return starts, counts, least[starts], content


def without_repeats(text: bytes, starts: np.ndarray, counts: np.ndarray) -> tuple[int, int, bytes]:
    """Bytes removed, runs removed and what remains when the ``counts`` passages from ``starts`` on go."""
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + counts - 1 + LENGTH, -1)
    gone = np.cumsum(change[:-1]) > 0
    runs = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
    return int(gone.sum()), runs, np.frombuffer(text, np.uint8)[~gone].tobytes()


def _first_holders(anchors: np.ndarray, contents: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of spans by anchor and content, where each content starts in it, and which spans an earlier document has."""
    order = np.lexsort((docs, contents, anchors))
    anchors, contents, docs = anchors[order], contents[order], docs[order]
    begins = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (contents[1:] != contents[:-1])]))
    repeated = np.empty(len(order), bool)
    repeated[order] = docs > np.repeat(docs[begins], np.diff(np.append(begins, len(docs))))
    return order, begins, repeated


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``PIECE_BYTES`` of text, or one text that is longer."""
    for batch in batches:
        sizes = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column("text")], np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // PIECE_BYTES)) + 1).tolist(), len(sizes)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False) if b > a)


def _cut(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Spans by bucket of their anchor, packed into one row for each bucket and batch.

    Of spans that several documents of a batch have, those of the first one
    are compared with other batches; the others are known to be repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            found = [spans(t.as_py()) for t in batch.column("text")]
            starts, counts, anchors, contents = (np.concatenate(part) for part in zip(*found, strict=True))
            if not len(starts):
                continue
            docs = np.repeat(batch.column("doc").to_numpy(), [len(f[0]) for f in found])
            _, _, known = _first_holders(anchors, contents, docs)
            bucket = (anchors % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((known, bucket))
            cuts = np.flatnonzero(np.diff(bucket[order] * 2 + known[order])) + 1
            rows = []
            for part in np.split(order, cuts):
                columns = [docs[part], starts[part].astype(np.int32), counts[part].astype(np.uint8)]
                if not known[part[0]]:
                    columns += [anchors[part], contents[part]]
                columns = [c.tobytes() for c in columns]
                rows.append((bucket[part[0]], *columns, *[None] * (5 - len(columns))))
            kinds = (pa.int64(), *[pa.binary()] * 5)
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["bucket", *PACKED])

    return run


def _compare(bucket: pa.Table) -> pa.Table:
    """The spans of a bucket that an earlier document has, and those that may hold passages of one."""
    kinds = (np.int64, np.int32, np.uint8, np.uint64, np.uint64)

    def unpacked(rows: pa.Table) -> list[np.ndarray]:
        return [np.frombuffer(b"".join(rows[c].to_pylist()), kind) for c, kind in zip(PACKED, kinds, strict=True) if rows[c].null_count == 0]

    known = bucket.filter(bucket["anchors"].is_null())
    docs, starts, counts = unpacked(known)[:3]
    parts = [(docs, starts, counts, np.zeros(len(docs), np.uint64), np.ones(len(docs), np.int64), np.ones(len(docs), bool))]
    unsure = bucket.filter(bucket["anchors"].is_valid())
    if len(unsure):
        docs, starts, counts, anchors, contents = unpacked(unsure)
        order, begins, repeated = _first_holders(anchors, contents, docs)
        groups = np.flatnonzero(np.concatenate([[True], np.diff(anchors[order]) != 0]))
        sizes = np.diff(np.append(groups, len(order)))
        n_contents = np.empty(len(order), np.int64)
        n_contents[order] = np.repeat(np.diff(np.searchsorted(begins, np.append(groups, len(order)))), sizes)
        shared = np.empty(len(order), bool)
        shared[order] = np.repeat(np.minimum.reduceat(docs[order], groups) < np.maximum.reduceat(docs[order], groups), sizes)
        kept = repeated | shared & (n_contents > 1)
        parts.append(tuple(c[kept] for c in (docs, starts, counts, anchors, n_contents, repeated)))
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
    types = (np.int64, np.int32, np.int32, np.int64, np.int64, bool)
    return pa.table([pa.array(c.astype(t)) for c, t in zip(columns, types, strict=True)], ["doc", "start", "count", "anchor", "contents", "repeated"])


def _quote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, text, places in zip(batch.column("doc"), batch.column("text"), batch.column("places"), strict=True):
            raw, flat = text.as_py(), places.values
            ends = zip(flat.field("start").to_pylist(), flat.field("count").to_pylist(), strict=True)
            quoted = pa.array([raw[a : a + n - 1 + LENGTH] for a, n in ends], pa.binary())
            columns = [pa.array([doc.as_py()] * len(flat), pa.int64()), quoted, *(flat.field(c) for c in ("start", "shard", "split"))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc", "bytes", "start", "shard", "split"])


def _match(shard: pa.Table) -> pa.Table:
    """Passages of one index that a smaller document has; of split anchors also the others, with their hash."""
    docs, begins = shard["doc"].to_numpy(), shard["start"].to_numpy()
    quoted = shard["bytes"].to_pylist()
    lengths = np.array([len(q) for q in quoted], np.int64)
    text, starts = joined(np.frombuffer(b"".join(quoted), np.uint8), lengths)
    owners = RunIndex(text, np.repeat(docs, lengths + 1), LENGTH).first_owner(text, starts, lengths, SPAN)
    inside = np.arange(SPAN) < (lengths - LENGTH + 1)[:, None]
    earlier = inside & (owners < docs[:, None])
    edges = np.diff(np.pad(earlier, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (row, first), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    found = [(docs[row], begins[row] + first, end - first, np.zeros(len(row), np.int64), np.ones(len(row), bool))]
    for i in np.flatnonzero(shard["split"].to_numpy()):
        at = np.flatnonzero(inside[i] & ~earlier[i])
        hashes = string_hashes(np.frombuffer(quoted[i], np.uint8), LENGTH)[at].view(np.int64)
        found.append((np.repeat(docs[i], len(at)), begins[i] + at, np.ones(len(at), np.int64), hashes, np.zeros(len(at), bool)))
    columns = [np.concatenate(part) for part in zip(*found, strict=True)]
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.bool_())
    return pa.table([pa.array(c, k, safe=False) for c, k in zip(columns, kinds, strict=True)], ["doc", "start", "count", "hash", "repeated"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, places in zip(batch.column("text"), batch.column("places"), strict=True):
            raw = text.as_py()
            starts, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
            if places.is_valid:
                starts, counts = (places.values.field(c).to_numpy().astype(np.int64) for c in ("start", "count"))
            removed, runs, kept = without_repeats(raw, starts, counts)
            rows.append((len(raw), removed, runs, kept, hashlib.sha256(kept).hexdigest()))
        columns = list(zip(*rows, strict=True)) if rows else [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
        )


def remove_repeats(docs: DataFrame, indexed: int = INDEXED) -> DataFrame:
    """Every document (``doc_id``, ``text``) without the passages that start in one with a smaller id.

    Texts are compared as UTF-8 bytes, cut into spans of passages with a common
    anchor. A span that a smaller document has too goes as a whole. Where an
    anchor has several different spans, indexes over about ``indexed`` of
    them match their passages; an anchor with more spans than that is split
    over several indexes, and what each leaves is compared by hash.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes), ``kept`` (the remaining bytes) and ``kept_sha256``, one
    row per input row. Null texts count as empty; texts shorter than a
    passage stay whole. Ids must be unique, though a row may be repeated as
    a whole; such rows don't repeat each other.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    cut = texts.mapInArrow(_cut(size // BUCKET_BYTES + 1), ", ".join(["bucket long", *(f"{c} binary" for c in PACKED)]))
    compared = "doc long, start int, count int, anchor long, contents long, repeated boolean"
    held = written(cut.groupBy("bucket").applyInArrow(_compare, compared))

    partly = held.where("not repeated")
    shards = partly.count() // indexed + 1
    parts = F.floor(F.col("contents") / indexed) + 1
    shard = F.pmod(F.xxhash64("anchor", F.pmod(F.xxhash64("doc"), parts)), F.lit(shards)).alias("shard")
    places = partly.groupBy("doc").agg(F.collect_list(F.struct("start", "count", shard, (parts > 1).alias("split"))).alias("places"))
    quoted = texts.join(places, "doc").mapInArrow(_quote, "doc long, bytes binary, start int, shard long, split boolean")
    matched = written(quoted.groupBy("shard").applyInArrow(_match, "doc long, start int, count int, hash long, repeated boolean"))
    left = matched.where("not repeated")
    firsts = left.groupBy("hash").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    late = left.join(firsts, "hash").where("doc > first")

    place = F.struct("start", "count").alias("place")
    gone = held.where("repeated").select("doc", place).union(matched.where("repeated").select("doc", place)).union(late.select("doc", place))
    gone = gone.groupBy("doc").agg(F.collect_list("place").alias("places"))
    return texts.join(gone, "doc", "left").select("doc", "text", "places").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    )
