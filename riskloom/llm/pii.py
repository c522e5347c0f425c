"""PII detection and redaction using a conditional random field (CRF) over word-shape features.

The CRF tags every token of every line, so it can use context, such as a name after a title or a key
after ``password=``. Fixed-format PII is also matched by regex, and the CRF adds what those patterns
miss. Word shapes cannot distinguish card numbers from other long numbers, so a tagged card must
also pass the Luhn check. The model is a few hundred kilobytes, and tagging takes one pass with no
shuffle.
"""

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from riskloom.functions.sql import aliased_columns
from riskloom.llm.crf import LinearChainCRF, fit_crf
from riskloom.llm.frames import with_kernel_columns
from riskloom.llm.pii_patterns import (
    PII_KINDS,
    contains_card_number,
    find_pattern_spans,
)
from riskloom.llm.word_shapes import FEATURE_COUNT, Tokens
from riskloom.llm.words import counts_to_offsets, records, run_start_mask


class Span(NamedTuple):
    """A character range from ``start`` to ``stop`` (exclusive); ``exact`` marks a regex match."""

    kind: str
    start: int
    stop: int
    exact: bool


_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "stop": pa.int64(),
            "exact": pa.bool_(),
        }
    )
)


class Tagger(NamedTuple):
    """A linear-chain CRF tagger where tag ``i + 1`` is ``kinds[i]`` and tag 0 is non-PII."""

    chain: LinearChainCRF
    kinds: tuple[str, ...]

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Return each text's PII spans, sorted by kind (in ``kinds`` order) and then by start."""
        spans_by_text = [
            [Span(*match, True) for match in find_pattern_spans(text)] for text in texts
        ]
        tokens = Tokens(pa.array(texts, pa.large_string()))
        tags = self.chain.decode(tokens.features(), tokens.line_lengths)
        pii_indices = np.flatnonzero(tags)
        rows = tokens.first.searchsorted(pii_indices, "right") - 1
        starts, stops = tokens.code_points(
            rows, tokens.edges.reshape(-1, 2)[pii_indices].T
        )
        uncovered = (
            _find_overlapping_spans(spans_by_text, texts, rows, starts, starts + 1) < 0
        )
        uncovered |= (
            _find_overlapping_spans(spans_by_text, texts, rows, stops - 1, stops) < 0
        )
        pii_indices = pii_indices[uncovered]
        rows = rows[uncovered]
        starts = starts[uncovered]
        stops = stops[uncovered]

        line_numbers = counts_to_offsets(tokens.line_lengths).searchsorted(
            pii_indices, "right"
        )
        is_span_start = run_start_mask(
            pii_indices - np.arange(len(pii_indices)), tags[pii_indices], line_numbers
        )
        columns = (
            rows[is_span_start],
            tags[pii_indices[is_span_start]],
            starts[is_span_start],
            stops[np.roll(is_span_start, -1)],
        )
        for row, tag, start, stop in np.column_stack(columns).tolist():
            kind = self.kinds[tag - 1]
            if kind != "card" or contains_card_number(texts[row][start:stop]):
                spans_by_text[row].append(Span(kind, start, stop, False))
        return [
            sorted(spans, key=lambda s: (self.kinds.index(s.kind), s.start))
            for spans in spans_by_text
        ]


def fit_tagger(examples: DataFrame, max_examples: int = 20_000) -> Tagger:
    """Fit a tagger on ``text`` and ``spans``, disjoint (``kind``, ``start``, ``stop``) structs.

    Examples should be sentences or paragraphs. Up to ``max_examples`` are sampled by hash and
    collected for local training. Null texts, null spans and spans with a null field are ignored.
    If there are no labelled spans, the tagger returns only regex matches.
    """
    valid_examples = examples.filter("text IS NOT NULL").select("text", "spans")
    sample = (
        valid_examples.orderBy(*aliased_columns(draw="xxhash64(text)"))
        .limit(max_examples)
        .collect()
    )
    texts = [row.text for row in sample]
    labelled_spans = [
        [
            Span(s.kind, s.start, s.stop, True)
            for s in row.spans or ()
            if s and None not in tuple(s)
        ]
        for row in sample
    ]
    labels = [span.kind for spans in labelled_spans for span in spans]
    kinds = (*PII_KINDS, *sorted(set(labels).difference(PII_KINDS)))

    tokens = Tokens(pa.array(texts, pa.large_string()))
    starts, stops = tokens.code_points(
        tokens.rows, np.stack([tokens.starts, tokens.ends])
    )
    span_tags = np.array([kinds.index(kind) + 1 for kind in labels] + [0])
    tags = span_tags[
        _find_overlapping_spans(labelled_spans, texts, tokens.rows, starts, stops)
    ]
    shape = (FEATURE_COUNT, len(kinds) + 1)
    return Tagger(fit_crf(tokens.features(), tags, tokens.line_lengths, shape), kinds)


def with_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``personal_data``, the :class:`Span` structs found in each full ``text`` (empty if null).

    All rows, including duplicates, and all other columns are preserved. An existing
    ``personal_data`` column is replaced.
    """
    return with_kernel_columns(
        docs,
        "text",
        lambda texts: records(
            personal_data=pa.array(
                tagger.spans(_decode_texts(texts)), _SPANS_ARROW_TYPE
            )
        ),
        "personal_data array<struct<kind string, start bigint, stop bigint, exact boolean>>",
    )


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, such as ``[EMAIL]``; nothing else changes.

    Overlapping spans are merged and take the kind of the first. Null texts stay null.
    """
    row_structs = docs.selectExpr("text", "struct(*) AS whole")
    redacted = with_kernel_columns(
        row_structs, "text", functools.partial(_redact_batch, tagger), "masked string"
    )
    redacted_text = coalesce("masked", "text")
    return redacted.select(
        redacted.whole.withField("text", redacted_text).alias("whole")
    ).select("whole.*")


def _decode_texts(texts: pa.Array) -> list[str]:
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [text.decode(errors="replace") for text in encoded]


def _redact_batch(tagger: Tagger, batch: pa.Array) -> pa.StructArray:
    """Return the redacted texts, with null for PII-free ones to avoid sending them back to the JVM."""

    def redact_text(text: str, spans: list[Span]) -> str | None:
        parts, cursor = [], 0
        for span in sorted(spans, key=lambda span: (span.start, -span.stop)):
            if span.start >= cursor:
                parts += text[cursor : span.start], f"[{span.kind.upper()}]"
            cursor = max(cursor, span.stop)
        return "".join([*parts, text[cursor:]]) if spans else None

    texts = _decode_texts(batch)
    return records(
        masked=pa.array(map(redact_text, texts, tagger.spans(texts)), pa.string())
    )


def _find_overlapping_spans(
    spans_by_text: list[list[Span]],
    texts: list[str],
    rows: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> np.ndarray:
    """Return the flattened index of a span overlapping each token, or -1. Tokens must be sorted."""
    text_offsets = counts_to_offsets(list(map(len, texts)))
    starts = starts + text_offsets[rows]
    stops = stops + text_offsets[rows]
    span_indices = np.full(len(rows), -1)
    flattened_spans = (
        (text_offsets[row], span)
        for row, spans in enumerate(spans_by_text)
        for span in spans
    )
    for span_index, (offset, span) in enumerate(flattened_spans):
        first_token = stops.searchsorted(offset + span.start, "right")
        span_indices[first_token : starts.searchsorted(offset + span.stop)] = span_index
    return span_indices
