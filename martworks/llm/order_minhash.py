"""Fingerprints of texts that tell how far one text is from another in edits, not only in shared words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word, or eight characters of a longer one, so that a long run without blanks is not a single word.
PIECE = r"[^\x20\x09-\x0D]{1,8}"
#: Pieces in a k-mer.
K = 3
#: k-mers in a tuple.
TUPLE = 2
#: A fingerprint has two to this power components.
BITS = 5
#: Bits for a place in a text, which has fewer than 2 ** 31 characters.
PLACE_BITS = 31
#: Steps that find how often a k-mer came before: together they reach any number of occurrences.
STEPS = [1 << i for i in range(30, -1, -1)]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _placed(hashed: Column, place: Column) -> Column:
    """A hash and a place in one number, which sorts much faster than a struct: 33 bits of hash, 31 of place."""
    return F.shiftleft(F.shiftright(hashed, PLACE_BITS), PLACE_BITS).bitwiseOR(place)


def _hash(placed: Column) -> Column:
    return F.shiftright(placed, PLACE_BITS)


def _place(placed: Column) -> Column:
    return placed.bitwiseAND((1 << PLACE_BITS) - 1)


def _kmers(pieces: Column) -> Column:
    """The hash and place of the k-mer that starts at each piece, in order; the last ones are shorter."""
    kmer = lambda piece, i: F.xxhash64(piece, *[F.get(pieces, i + j) for j in range(1, K)])
    return F.sort_array(F.transform(pieces, lambda piece, i: _placed(kmer(piece, i), i)))


def _ranked(kmers: Column) -> Column:
    """The random rank and place of each occurrence of each k-mer, in order."""

    def rank(x: Column, i: Column, steps: Column) -> Column:
        same = lambda back: _hash(F.get(kmers, i - back)) == _hash(x)
        earlier = F.aggregate(steps, F.lit(0), lambda n, step: F.when(same(n + step), n + step).otherwise(n))
        return _placed(F.xxhash64(_hash(x), F.when(same(F.lit(1)), earlier).otherwise(0)), _place(x))

    possible = F.filter(F.array(*map(F.lit, STEPS)), lambda step: step < F.size(kmers))
    return _let(possible, lambda steps: F.sort_array(F.transform(kmers, lambda x, i: rank(x, i, steps))))


def _component(ranked: Column) -> Column:
    """The component that a rank belongs to: its first bits."""
    return F.shiftright(ranked, 64 - BITS)


def _least(ranked: Column) -> Column:
    """The k-mers of least rank of each component."""
    first = lambda x, i: (i < TUPLE) | (_component(F.get(ranked, i - TUPLE)) != _component(x))
    return F.filter(ranked, first)


def _signature(least: Column) -> Column:
    """The hash of each component's tuple in text order, null where a short text has no k-mer for it."""

    def signed(own: Column) -> Column:
        ordered = F.array_sort(own, lambda x, y: (_place(x) - _place(y)).cast("int"))
        return F.when(F.size(own) > 0, F.xxhash64(F.transform(ordered, _hash)).bitwiseAND(0xFFFFFFFF))

    components = F.sequence(F.lit(-(1 << BITS - 1)), F.lit((1 << BITS - 1) - 1))
    return F.transform(components, lambda c: _let(F.filter(least, lambda x: _component(x) == c), signed))


def order_minhash(text: str | Column) -> Column:
    """The Order MinHash of a whole text, an array of 32 hashes.

    Every occurrence of every k-mer of three words gets a random rank from
    its words and its occurrence number, and belongs to one component by that
    rank. A component takes its two k-mers of least rank, puts them in text
    order and hashes the tuple. So it stays the same only where both k-mers
    and their order do. Ranks are drawn once for all components, not once for
    each, which costs one pass however many there are.

    Texts that differ only in white space have equal fingerprints. Null
    counts as empty; a text without words has only null components, a short
    one has some.
    """
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0))
    return _let(pieces, lambda p: _let(_kmers(p), lambda k: _let(_ranked(k), lambda r: _let(_least(r), _signature))))


def likeness(a: str | Column, b: str | Column) -> Column:
    """The share of equal components of two fingerprints among those that either has; 1 if neither has any."""
    same = F.zip_with(a, b, lambda x, y: F.when(x.isNotNull() | y.isNotNull(), x.eqNullSafe(y).cast("int")))
    known = F.filter(same, F.isnotnull)
    return F.coalesce(F.try_divide(F.aggregate(known, F.lit(0), lambda n, x: n + x), F.size(known)), F.lit(1.0))


def fingerprint_text(fingerprint: str | Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each component, ``-`` for a null one."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 8, "0")), " ", "-")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``docs`` (``text``) with all its columns and its ``fingerprint``; a column of that name is replaced."""
    return docs.withColumn("fingerprint", order_minhash("text"))
