"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles, sorted by ascending corpus frequency. A
passage missing at most ``n`` of them must contain one of the ``n + 1`` rarest, so only that prefix
is joined with the documents. Length and position filters then prune the candidates, and the rest
are verified word by word.

Neither side is collected to the driver. A size-capped Bloom filter drops non-matching document
shingles before they are exploded into rows; larger benchmarks send more false positives to the join.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from riskloom.functions.sql import aliased_columns, struct
from riskloom.llm.frames import save_lookup_table, slice_by_size, with_kernel_columns
from riskloom.llm.words import NON_ALPHANUMERIC, TokenisedTexts, lists, ranges, records
from riskloom.operators.skew import HotKeys
from riskloom.sources.tables import materialize

MOST_FILTER_BITS = 1 << 28

_FILTER_BITS_PER_TOKEN = 256


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and matched ``spans`` per document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A window is ``window_words`` consecutive
    words of an item, or the whole item if it is shorter. It matches a document span of equal length
    that has at least a ``containment`` fraction of its shingles at the same offsets; the default
    requires an exact match. ``spans`` holds the ``start`` and ``stop`` word offsets of each match,
    and ``n_hit`` counts the words covered by any span.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased. Null
    texts and texts without words never match. Results are deduplicated by id and text, and a null
    ``doc_id`` is treated as a regular id. Items with a null id count towards ``n_hit`` but are
    omitted from ``item_ids``. Other columns are ignored.
    """
    return _find_contamination(
        docs, benchmark, window_words, shingle_words, containment
    ).drop("text_key")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Drop rows in which :func:`find_benchmark_passages` finds a match, keeping all columns."""
    matches = _find_contamination(
        docs, benchmark, window_words, shingle_words, containment
    )
    contaminated = save_lookup_table(
        matches.filter("n_hit > 0").select("doc_id", "text_key"), "contaminated"
    )
    join_cond = docs["doc_id"].eqNullSafe(contaminated.doc_id) & (
        xxhash64(docs["text"]) == contaminated.text_key
    )
    return docs.join(contaminated, join_cond, "left_anti")


def _find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shingle_words: int,
    containment: float,
) -> DataFrame:
    if not (0 < containment <= 1 and 0 < shingle_words <= window_words):
        raise ValueError(
            "containment must be in (0, 1], and a shingle must fit into a window"
        )
    windows = materialize(
        _build_benchmark_windows(benchmark, window_words, shingle_words), "item-windows"
    )
    prefixes = materialize(_prefixes(windows, docs, containment), "window-prefixes")
    doc_probes = materialize(
        _extract_probes(
            docs, _build_bloom_filter(prefixes), window_words, shingle_words
        ),
        "probes",
    )

    doc_columns = ["doc_id", "text_key", "n_words"]
    probes = doc_probes.selectExpr(*doc_columns, "inline(probes)")
    in_bounds = (
        "at >= offset AND at - offset + size(words) <= n_words AND before >= offset"
    )
    shingle_matches = (
        "slice(context, before - offset + i, width) = slice(words, i, width)"
    )
    is_contained = f"size(filter(sequence(1, size(words) - width + 1), i -> {shingle_matches})) >= needed"
    span = struct(start="at - offset", stop="at - offset + size(words)")
    hits = (
        HotKeys(probes, ["token"])
        .join(probes, prefixes, where=f"if({in_bounds}, {is_contained}, false)")
        .selectExpr(*doc_columns, f"{span} AS span", "item_ids")
    )
    doc_matches = (
        hits.unionByName(doc_probes.select(*doc_columns), allowMissingColumns=True)
        .groupBy(*doc_columns)
        .agg(
            *aliased_columns(
                spans="array_sort(collect_set(span))",
                item_ids="array_sort(array_distinct(flatten(collect_set(item_ids))))",
            )
        )
    )
    hit_positions = (
        "array_distinct(flatten(transform(spans, s -> sequence(s.start, s.stop - 1))))"
    )
    return doc_matches.selectExpr(
        *doc_columns, f"bigint(size({hit_positions})) AS n_hit", "item_ids", "spans"
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return distinct windows with their ``words``, ``item_ids``, shingle hashes and shingle ``width``."""

    def extract_windows(texts: pa.Array) -> pa.StructArray:
        words = TokenisedTexts(texts, NON_ALPHANUMERIC, fold=True)
        window_counts = np.maximum(words.counts - window_words + 1, words.counts > 0)
        starts = ranges(words.first[:-1], window_counts)
        sizes = np.repeat(np.minimum(words.counts, window_words), window_counts)
        widths = np.minimum(sizes, shingle_words)
        shingle_counts = sizes - widths + 1
        tokens = words.run_hashes(
            ranges(starts, shingle_counts), np.repeat(widths, shingle_counts)
        )
        windows = records(
            words=lists(sizes, words.strings(ranges(starts, sizes))),
            width=widths,
            tokens=lists(shingle_counts, tokens.view(np.int64)),
        )
        return records(windows=lists(window_counts, windows))

    schema = (
        "windows array<struct<words array<string>, width int, tokens array<bigint>>>"
    )
    return (
        with_kernel_columns(
            benchmark.select("item_id", "text"), "text", extract_windows, schema
        )
        .selectExpr("item_id", "inline(windows)")
        .groupBy("words", "width", "tokens")
        .agg(*aliased_columns(item_ids="collect_set(item_id)"))
    )


def _prefixes(windows: DataFrame, docs: DataFrame, containment: float) -> DataFrame:
    """Return one row per window and prefix ``token``, with the token's ``offset`` in the window."""
    tokens = windows.selectExpr(
        "words", "width", "item_ids", "posexplode(tokens) AS (offset, token)"
    )
    by_frequency = (
        "array_sort(collect_list(struct(coalesce(uses, 0) AS uses, token, offset)))"
    )
    return (
        tokens.join(
            _count_candidate_shingles(docs, _build_bloom_filter(tokens)),
            "token",
            "left",
        )
        .groupBy("words", "width", "item_ids")
        .agg(
            *aliased_columns(
                ranked=by_frequency, needed=f"int(ceil(count(*) * {containment}))"
            )
        )
        .selectExpr("*", "inline(slice(ranked, 1, size(ranked) - needed + 1))")
        .filter("uses > 0")
        .drop("ranked", "uses")
    )


class _BloomFilter:
    """A Bloom filter of shingles that derives two bit positions from the halves of a 64-bit hash."""

    def __init__(self, bitmap: np.ndarray, widths: Sequence[int]):
        self._bitmap, self._widths = bitmap, widths

    def passing(self, words: TokenisedTexts) -> np.ndarray:
        """Return candidate shingles in text order, as three rows: start word index, width and hash."""
        candidates = [np.zeros((3, 0), np.int64)]
        for width in self._widths:
            starts = words.windows(width)
            tokens = words.run_hashes(starts, width).view(np.int64)
            for shift in (0, 32):
                bit = (tokens >> shift) & (64 * len(self._bitmap) - 1)
                hit_indices = np.flatnonzero((self._bitmap[bit >> 6] >> (bit & 63)) & 1)
                starts = starts[hit_indices]
                tokens = tokens[hit_indices]
            candidates.append(np.stack([starts, np.full_like(starts, width), tokens]))
        shingles = np.hstack(candidates)
        return shingles.take(np.argsort(shingles[0], kind="stable"), axis=1)


def _build_bloom_filter(tokens: DataFrame) -> _BloomFilter:
    count, widths = tokens.selectExpr("count(*)", "collect_set(width)").first()
    n_bits = min(
        2 ** math.ceil(math.log2((count + 1) * _FILTER_BITS_PER_TOKEN)),
        MOST_FILTER_BITS,
    )
    nonzero_cells = (
        tokens.selectExpr("explode(array(token, shiftright(token, 32))) AS half")
        .groupBy(*aliased_columns(cell=f"shiftright(half & {n_bits - 1}, 6)"))
        .agg(*aliased_columns(bits="bit_or(shiftleft(1L, int(half & 63)))"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return _BloomFilter(bitmap, sorted(widths))


def _count_candidate_shingles(docs: DataFrame, bloom_filter: _BloomFilter) -> DataFrame:
    """Count corpus-wide occurrences of each ``token`` that passes the Bloom filter."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            chunk for batch in batches for chunk in slice_by_size(batch["text"])
        ):
            _, _, tokens = bloom_filter.passing(
                TokenisedTexts(texts, NON_ALPHANUMERIC, fold=True)
            )
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), ["token", "uses"]
            )

    partial_counts = docs.select("text").mapInArrow(
        count_shingles, "token bigint, uses bigint"
    )
    return partial_counts.groupBy("token").agg(*aliased_columns(uses="sum(uses)"))


def _extract_probes(
    docs: DataFrame, bloom_filter: _BloomFilter, window_words: int, shingle_words: int
) -> DataFrame:
    """Extract document shingles that pass the Bloom filter, with context for any enclosing window.

    ``at`` is the probe's word offset in the document, and ``before`` is its word offset in ``context``.
    """

    def build_probes(texts: pa.Array) -> pa.StructArray:
        words = TokenisedTexts(texts, NON_ALPHANUMERIC, fold=True)
        starts, widths, tokens = bloom_filter.passing(words)
        doc_indices = words.first.searchsorted(starts, "right") - 1
        context_radius = np.where(
            widths < shingle_words, 0, window_words - shingle_words
        )
        context_starts = np.maximum(starts - context_radius, words.first[doc_indices])
        sizes = (
            np.minimum(starts + widths + context_radius, words.first[doc_indices + 1])
            - context_starts
        )
        probes = records(
            token=tokens,
            at=starts - words.first[doc_indices],
            before=starts - context_starts,
            context=lists(sizes, words.strings(ranges(context_starts, sizes))),
        )
        probe_counts = np.bincount(doc_indices, minlength=len(texts))
        return records(n_words=words.counts, probes=lists(probe_counts, probes))

    probe_schema = "struct<token bigint, at int, before int, context array<string>>"
    keyed_docs = docs.selectExpr("doc_id", "text", "xxhash64(text) AS text_key")
    doc_probes = with_kernel_columns(
        keyed_docs,
        "text",
        build_probes,
        f"n_words bigint, probes array<{probe_schema}>",
    )
    return doc_probes.drop("text")
