"""Detect license text by n-gram diagonal voting, using only Spark SQL.

Each n-gram shared by a document and a template votes for a diagonal: its document position minus
its template position. An exact copy puts all votes on one diagonal, and each inserted or deleted
word shifts the remaining votes to an adjacent one. Documents are scanned once, and only the votes
are shuffled, in a single exchange.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, lit, posexplode

from riskloom.functions.sql import aliased_columns, over, struct
from riskloom.llm.license_texts import TEMPLATES, LicenseTemplate

# The catalogue is broadcast. The full texts of all well-known licenses fit within these limits.
MAX_CATALOGUE_CHARACTERS = 5_000_000
MAX_TEMPLATE_WORDS = 50_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_DOC_COLUMNS = ("doc_id", "text_key", "n_words")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
    max_shift: int = 6,
    min_score: float = 0.75,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and license ``matches``, sorted by position, for each document.

    Each match has ``start`` and ``stop`` word offsets (zero-based, end-exclusive), the ``template``
    index, its ``label`` and a ``score`` of 1 - word edit distance / max(span length, template length).
    Diagonals up to ``max_shift`` apart are merged. Templates of at most ``2 * max_shift`` words are
    treated as phrases: they must match exactly, and every occurrence is reported.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased. Null
    or empty text has no words and no matches. Results are deduplicated by id and text, and a null id
    is treated as a regular id. Other columns are ignored.
    """
    catalogue = _build_catalogue(docs.sparkSession, templates, ngram_size)
    tokenised_df = docs.select(
        "doc_id", *aliased_columns(text_key="xxhash64(text)", words=_words("text"))
    )
    doc_ngrams = _explode_ngrams(tokenised_df, ["doc_id", "text_key"], ngram_size)
    template_ngrams = _explode_ngrams(catalogue, ["template"], ngram_size).selectExpr(
        "gram_hash", "template", "n_words AS template_words", "at AS template_at"
    )
    # Keep each document's first row even if unmatched, so every document appears in the result.
    votes = doc_ngrams.join(broadcast(template_ngrams), "gram_hash", "left").filter(
        "template IS NOT NULL OR coalesce(at, 0) = 0"
    )
    diagonals = (
        votes.repartition("doc_id", "text_key")
        .groupBy(
            *_DOC_COLUMNS,
            "template",
            "template_words",
            *aliased_columns(diagonal="at - template_at"),
        )
        .agg(*aliased_columns(votes="collect_set(struct(at, gram))"))
    )
    flagged_diagonals = diagonals.selectExpr(
        "*", f"template_words <= {2 * max_shift} AS verbatim"
    )
    spans = _score_candidate_bands(
        _merged(flagged_diagonals, max_shift), catalogue, ngram_size, min_score
    )
    meets_threshold = f"score >= if(verbatim, 1, {min_score})"
    match = f"if({meets_threshold}, struct(start, stop, template, label, score), NULL)"
    doc_matches = spans.groupBy(*_DOC_COLUMNS).agg(
        *aliased_columns(matches=f"array_sort(collect_list({match}))")
    )
    return doc_matches.drop("text_key")


def _words(text_expr: str) -> str:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowercased = f"translate(coalesce({text_expr}, ''), '{upper}', '{upper.lower()}')"
    return f"regexp_extract_all({lowercased}, r'{_WORD_PATTERN}', 0)"


def _build_catalogue(
    spark: SparkSession, templates: Sequence[LicenseTemplate], ngram_size: int
) -> DataFrame:
    """Validate the templates and return a DataFrame of ``template``, ``label`` and ``words``."""
    if not 0 < sum(len(text) for _, text in templates) <= MAX_CATALOGUE_CHARACTERS:
        raise ValueError(
            f"templates must hold 1 to {MAX_CATALOGUE_CHARACTERS} characters in all"
        )
    for label, text in templates:
        if (
            not ngram_size
            <= len(re.findall(_WORD_PATTERN, text.lower()))
            <= MAX_TEMPLATE_WORDS
        ):
            raise ValueError(
                f"{label}: a template has {ngram_size} to {MAX_TEMPLATE_WORDS} words"
            )
    entries = array(*(array(lit(label), lit(text)) for label, text in templates))
    entries_df = spark.range(0, 1, 1, 1).select(
        posexplode(entries).alias("template", "entry")
    )
    return entries_df.select(
        "template", *aliased_columns(label="entry[0]", words=_words("entry[1]"))
    )


def _explode_ngrams(
    tokenised_df: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    """Return one row per n-gram of ``size`` words, or one row with a null n-gram for shorter texts."""
    ngram_count = f"greatest(n_words - {size - 1}, 0)"
    shifted_slices = ", ".join(
        f"slice(words, {shift + 1}, {ngram_count})" for shift in range(size)
    )
    return (
        tokenised_df.selectExpr(*keys, "words", "size(words) AS n_words")
        .selectExpr(
            *keys,
            "n_words",
            f"posexplode_outer(arrays_zip({shifted_slices})) AS (at, gram)",
        )
        .selectExpr("*", "xxhash64(gram) AS gram_hash")
    )


def _merged(diagonals: DataFrame, max_shift: int) -> DataFrame:
    """Keep diagonals whose vote count is a local maximum, and merge in their neighbours' votes."""
    band_window = over(
        [*_DOC_COLUMNS, "template", "if(verbatim, diagonal, 0)"],
        "diagonal",
        f"RANGE BETWEEN {max_shift} PRECEDING AND {max_shift} FOLLOWING",
    )
    rank_key = struct(votes="size(votes)", earlier="-diagonal")
    return diagonals.selectExpr(
        *_DOC_COLUMNS,
        "template",
        "verbatim",
        f"max({rank_key}) {band_window} <=> {rank_key} AS peak",
        f"flatten(collect_list(votes) {band_window}) AS votes",
    ).filter("peak")


def _score_candidate_bands(
    bands: DataFrame, catalogue: DataFrame, ngram_size: int, min_score: float
) -> DataFrame:
    """Score each band that has enough votes, comparing the actual words rather than their hashes.

    Words are recovered from the votes, so a word in the span that no vote covers counts as a mismatch.
    """
    word_structs = ", ".join(
        struct(at=f"vote.at + {shift}", word=f"vote.gram.`{shift}`")
        for shift in range(ngram_size)
    )
    padding = "repeat('?', placed.at - coalesce(get(span, i - 1).at + 1, placed.at))"
    encoded_span = f"array_join(transform(span, (placed, i) -> {padding} || {_encode_word_as_char('placed.word')}), '')"
    encoded_template = (
        f"array_join(transform(words, word -> {_encode_word_as_char('word')}), '')"
    )
    score = f"1 - levenshtein({encoded_span}, {encoded_template}) / greatest(size(words), stop - start)"
    span = f"array_sort(array_distinct(flatten(transform(votes, vote -> array({word_structs})))))"
    return (
        bands.join(broadcast(catalogue), "template", "left")
        .selectExpr("*", f"{span} AS span")
        .selectExpr(
            "*", "get(span, 0).at AS start", "get(span, size(span) - 1).at + 1 AS stop"
        )
        .selectExpr(
            "*", f"if(size(span) >= {min_score} * size(words), {score}, NULL) AS score"
        )
    )


def _encode_word_as_char(word_expr: str) -> str:
    """Return SQL that maps each template word to one character, for word-level edit distance."""
    return f"decode(unhex(lpad(hex(256 + array_position(words, {word_expr})), 4, '0')), 'UTF-16BE')"
