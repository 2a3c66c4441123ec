"""Language identification by compression."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: A language's dictionary is made of at most about so many snippets of so many characters.
SNIPPETS, SNIPPET_CHARS = 600, 400
#: Texts are compressed in blocks, so that the dictionary counts throughout a long text.
BLOCK_BYTES = 1024
#: Compression levels: a fast one for every text, and a thorough one for those on which it is unsure.
LEVELS = (3, 9)
#: Share of compressed size by which the best language must beat the next one to be sure, and not to be rejected.
SURE, NARROW = 0.05, 0.01

#: Digits and ASCII signs say nothing of the language.
_SIGNS_TO_BLANKS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def learn_dictionaries(
    docs: DataFrame, usable: Column, snippets: int = SNIPPETS, snippet_chars: int = SNIPPET_CHARS
) -> dict[str, bytes]:
    """Raw dictionary content for each ``lang`` of the ``usable`` rows of ``docs``.

    About ``snippets`` documents of each language are drawn by a hash of their
    id, one passage from each, so what reaches the driver is bounded for each
    language however large the corpus is. The commonest language comes first.
    """
    known = docs.where(usable & F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = sorted(known.groupBy("lang").count().collect(), key=lambda r: (-r["count"], r["lang"]))
    share = {r["lang"]: snippets / r["count"] for r in counts}
    if not share:
        return {}
    wanted = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col("lang")]
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(F.length("text") - snippet_chars, F.lit(0)) + 1)
    drawn = known.where(draw < wanted).select(
        "lang", "doc_id", F.substring("text", start.cast("int") + 1, F.lit(snippet_chars)).alias("snippet")
    )
    content: dict[str, list[str]] = {lang: [] for lang in share}
    for row in sorted(drawn.collect()):
        content[row["lang"]].append(row["snippet"])
    return {lang: letters_only(" ".join(parts)) for lang, parts in content.items()}


def letters_only(text: str) -> bytes:
    """The text in lower case with one blank for each run of white space, digits and signs."""
    return b" ".join(text.lower().encode().translate(_SIGNS_TO_BLANKS).split())


def compressors(dictionaries: Mapping[str, bytes], level: int) -> dict[str, zstandard.ZstdCompressor]:
    found = {}
    for lang in dictionaries:
        content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=level)
        found[lang] = zstandard.ZstdCompressor(level=level, dict_data=content, write_content_size=False)
    return found


def identify(text: str | None, by_level: Sequence[Mapping[str, zstandard.ZstdCompressor]]) -> tuple[str, float, bool]:
    """The language whose dictionary compresses the whole text best, its margin, and whether the choice is rejected."""
    if not text or not by_level[0] or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, True
    letters = letters_only(text)
    blocks = [letters[i : i + BLOCK_BYTES] for i in range(0, len(letters), BLOCK_BYTES)]
    for by_lang in by_level:
        sizes = {lang: sum(len(c.compress(b)) for b in blocks) for lang, c in by_lang.items()}
        best = min(sizes, key=sizes.get)
        margin = 1 - sizes.pop(best) / min(sizes.values()) if len(sizes) > 1 else 1.0
        if margin >= SURE:
            break
    return best, margin, margin < NARROW


def identify_languages(docs: DataFrame, dictionaries: Mapping[str, bytes]) -> DataFrame:
    """The language of each row of ``docs`` (``doc_id``, ``text``), from the whole text alone.

    Returns ``doc_id``, ``lang_pred``, ``score`` (0 to 1: the share of
    compressed size by which the best language beats the next) and
    ``rejected`` (the margin is too narrow to rely on; ``lang_pred`` still
    names the best). Null texts, texts without a letter, and all texts when
    nothing was learned, are ``und`` with score 0. Ties go to the language
    with the most documents to learn from; repeated rows get equal answers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_level = [compressors(dictionaries, level) for level in LEVELS]
        for batch in batches:
            found = [identify(t.as_py(), by_level) for t in batch.column("text")]
            lang, score, rejected = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())],
                names=["doc_id", "lang_pred", "score", "rejected"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double, rejected boolean")
