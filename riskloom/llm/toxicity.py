"""Detect toxic passages as maximal-scoring segments of word log-odds.

A word's score is its log-odds of occurring in toxic versus clean documents, under a Dirichlet prior
(Monroe, Colaresi and Quinn, 2008), minus a penalty that makes ordinary text score negative. In ``n``
clean words, the number of segments that score above ``s`` is Poisson with mean ``K n exp(-L s)``,
so their maximum is Gumbel-distributed (Karlin and Altschul, PNAS 1990). With ``K`` and ``L`` fitted
on clean documents, that mean identifies significant passages in a text of any length. Their total
surprisal is the document's evidence, which logistic calibration converts to a toxicity score.
"""

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.functions.sql import double, aliased_columns
from riskloom.llm.frames import save_lookup_table, with_kernel_columns
from riskloom.llm.segments import Segments, find_maximal_segments
from riskloom.llm.signatures import ShingleSets
from riskloom.llm.solvers import fit_univariate_logistic, sigmoid
from riskloom.llm.words import (
    NON_ALPHANUMERIC,
    TokenisedTexts,
    distinct_per_row,
    lists,
    records,
)
from riskloom.sources.tables import materialize

PASSAGE_SCHEMA = "struct<start bigint, stop bigint, score double, expected double>"

# Pseudocount added to each word's document frequency, split in proportion to the class sizes.
PRIOR_COUNT = 1.0
# Shrink log-odds towards 0 by this many standard errors, which zeroes out uninformative words.
SHRINKAGE = 2.0
WORD_PENALTY = 0.5
# Words are also scored by a prefix of this many bytes, so scores generalise to inflected forms.
STEM_BYTES = 6

# Round scores to multiples of this so that sums are exact and ties do not depend on batching.
_QUANTISATION_STEP = 2.0**-10


class Lexicon(NamedTuple):
    """Hashed words and stems with their log-odds, plus a final row of zeros for unknown tokens.

    The columns of ``odds`` exclude one clean occurrence, exclude one toxic occurrence, and include
    all occurrences, respectively. The first two allow leave-one-out scoring of training documents.
    """

    tokens: pa.Array
    odds: np.ndarray

    def segments(
        self, words: TokenisedTexts, labels: np.ndarray | None = None
    ) -> Segments:
        column = 2 if labels is None else np.repeat(labels, words.counts)
        token_indices = (
            pc.index_in(_token_keys(words).ravel(), self.tokens)
            .fill_null(-1)
            .to_numpy()
        )
        word_log_odds = self.odds[token_indices[0::2], column]
        stem_log_odds = self.odds[token_indices[1::2], column]
        log_odds = np.where(
            word_log_odds < 0, word_log_odds, np.maximum(word_log_odds, stem_log_odds)
        )
        return find_maximal_segments(log_odds - WORD_PENALTY, words.first)


class ToxicityModel(NamedTuple):
    """The lexicon, extreme-value parameters ``K`` and ``L``, and logistic calibration curve."""

    lexicon: Lexicon
    rate: float
    decay: float
    curve: np.ndarray

    def assess(self, texts: pa.Array) -> pa.StructArray:
        words = TokenisedTexts(texts, NON_ALPHANUMERIC, fold=True)
        segments = self.lexicon.segments(words)
        surprisal = self.decay * segments.scores - np.log1p(
            self.rate * words.counts[segments.rows]
        )
        rows, starts, stops, scores = (column[surprisal > 0] for column in segments)
        surprisal = surprisal[surprisal > 0]
        passages = records(
            start=words.code_points(rows, words.starts[starts]),
            stop=words.code_points(rows, words.ends[stops - 1]),
            score=scores,
            expected=self.rate * words.counts[rows] * np.exp(-self.decay * scores),
        )
        evidence = np.bincount(rows, surprisal, len(texts))
        return records(
            toxicity_score=sigmoid(self.curve[0] + self.curve[1] * np.log1p(evidence)),
            toxic_passages=lists(np.bincount(rows, minlength=len(texts)), passages),
        )


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_labelled: int = 200_000,
    max_tokens: int = 100_000,
) -> ToxicityModel:
    """Fit a toxicity model on documents labelled 0 or 1 in ``labels_df`` (``doc_id``, ``toxic``).

    Samples at most ``max_labelled`` documents by hash and keeps the ``max_tokens`` most informative
    words and stems. Exact and near duplicates count once, to avoid overweighting their rare words.
    Null and other labels are ignored; a document with both labels is treated as toxic. If either
    class is missing, no passages are detected. With no training documents, every text scores 0.5.
    """
    examples_df = _sample_training_examples(docs_df, labels_df, max_labelled)
    lexicon = _fit_lexicon(examples_df, max_tokens)

    def score_segments(batch: pa.StructArray) -> pa.StructArray:
        words = TokenisedTexts(batch.field("text"), NON_ALPHANUMERIC, fold=True)
        segments = lexicon.segments(words, batch.field("toxic").to_numpy())
        segment_counts = np.bincount(segments.rows, minlength=len(batch))
        return records(
            n_words=words.counts, scores=lists(segment_counts, segments.scores)
        )

    output_schema = "n_words bigint, scores array<double>"
    scored_df = with_kernel_columns(
        examples_df, "struct(text, toxic)", score_segments, output_schema
    ).drop("text")
    scored_df = materialize(scored_df, "training-segments")
    rate, decay = _fit_extreme_value_params(scored_df.filter("toxic = 0"))
    return ToxicityModel(
        lexicon, rate, decay, _fit_calibration_curve(scored_df, rate, decay)
    )


def with_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity_score`` (0 to 1) and ``toxic_passages``, computed over the full ``text``.

    Each passage has ``start`` and ``stop`` character offsets, a ``score``, and the ``expected``
    number (below 1) of passages scoring as high in a clean text of the same length. Null or empty
    text has no passages. All rows are kept, including duplicates. Existing columns are preserved
    unless they share a name with an output column.
    """
    output_schema = f"toxicity_score double, toxic_passages array<{PASSAGE_SCHEMA}>"
    return with_kernel_columns(docs_df, "text", model.assess, output_schema)


def _token_keys(words: TokenisedTexts) -> np.ndarray:
    """Return one (hash, stem) row per word."""
    return np.column_stack([words.hashes(), words.leading_bytes(STEM_BYTES)]).view(
        np.int64
    )


def _sample_training_examples(
    docs_df: DataFrame, labels_df: DataFrame, limit: int
) -> DataFrame:
    """Sample labelled texts and deduplicate them by MinHash, which near duplicates usually share."""

    def compute_min_hash(texts: pa.Array) -> pa.StructArray:
        return records(family=pc.list_slice(ShingleSets(texts, 5).as_lists(), 0, 1))

    texts_df = docs_df.select("doc_id", "text")
    valid_labels_df = (
        labels_df.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(*aliased_columns(toxic="int(max(toxic))"))
    )
    sampled_df = save_lookup_table(
        valid_labels_df.orderBy(*aliased_columns(draw="xxhash64(doc_id)")).limit(limit),
        "labelled",
    )
    hashed_df = with_kernel_columns(
        texts_df.join(sampled_df, "doc_id"),
        "text",
        compute_min_hash,
        "family array<long>",
    )
    deduplicated_df = hashed_df.groupBy("family", "toxic").agg(
        *aliased_columns(doc_id="min(doc_id)")
    )
    return texts_df.join(
        save_lookup_table(deduplicated_df.drop("family"), "examples"), "doc_id"
    )


def _fit_lexicon(examples_df: DataFrame, max_tokens: int) -> Lexicon:
    def extract_distinct_tokens(texts: pa.Array) -> pa.StructArray:
        words = TokenisedTexts(texts, NON_ALPHANUMERIC, fold=True)
        rows, tokens = distinct_per_row(
            np.repeat(words.rows, 2), _token_keys(words).ravel()
        )
        return records(tokens=lists(np.bincount(rows, minlength=len(texts)), tokens))

    token_counts_df = (
        with_kernel_columns(
            examples_df, "text", extract_distinct_tokens, "tokens array<bigint>"
        )
        .selectExpr("toxic", "explode(tokens) AS token")
        .groupBy("token")
        .agg(*aliased_columns(toxic="sum(toxic)", clean="sum(1 - toxic)"))
    )
    token_counts_df = materialize(token_counts_df, "token-uses")
    toxic_share = token_counts_df.selectExpr("sum(toxic) / sum(toxic + clean)").first()[
        0
    ]
    if toxic_share in (None, 0, 1):
        return Lexicon(pa.array([], pa.int64()), np.zeros((1, 3)))
    build_log_odds_expr = functools.partial(_shrunk_log_odds, toxic_share)
    log_odds_exprs = {
        "less_clean": build_log_odds_expr("toxic", "greatest(clean - 1, 0)"),
        "less_toxic": build_log_odds_expr("greatest(toxic - 1, 0)", "clean"),
        "odds": build_log_odds_expr("toxic", "clean"),
    }
    top_tokens = (
        token_counts_df.select("token", *aliased_columns(**log_odds_exprs))
        .filter("less_clean != 0 OR less_toxic != 0")
        .orderBy(*aliased_columns(strength="-abs(odds)"), "token")
        .limit(max_tokens)
        .toArrow()
    )
    log_odds = np.vstack(
        [np.column_stack([top_tokens[name] for name in log_odds_exprs]), np.zeros(3)]
    )
    return Lexicon(
        top_tokens["token"].combine_chunks(),
        np.round(log_odds / _QUANTISATION_STEP) * _QUANTISATION_STEP,
    )


def _shrunk_log_odds(toxic_share: float, toxic: str, clean: str) -> str:
    toxic = f"({toxic} + {double(PRIOR_COUNT * toxic_share)})"
    clean = f"({clean} + {double(PRIOR_COUNT * (1 - toxic_share))})"
    log_odds_expr = f"ln({toxic} / {clean} * {double((1 - toxic_share) / toxic_share)})"
    shrinkage_expr = f"{double(SHRINKAGE)} * sqrt(1 / {toxic} + 1 / {clean})"
    return (
        f"sign({log_odds_expr}) * greatest(abs({log_odds_expr}) - {shrinkage_expr}, 0)"
    )


def _fit_extreme_value_params(clean: DataFrame) -> tuple[float, float]:
    """Estimate segments per clean word and the inverse mean segment score, with add-one smoothing."""
    n_words, n_segments, total_score = clean.selectExpr(
        "coalesce(sum(n_words), 0)",
        "coalesce(sum(size(scores)), 0)",
        "coalesce(sum(aggregate(scores, 0D, (total, score) -> total + score)), 0)",
    ).first()
    return (n_segments + 1) / (n_words + 1), (n_segments + 1) / (total_score + 1)


def _fit_calibration_curve(
    scored_df: DataFrame, rate: float, decay: float
) -> np.ndarray:
    surprisal_expr = (
        f"greatest({double(decay)} * score - log1p({double(rate)} * n_words), 0)"
    )
    evidence_expr = f"aggregate(scores, 0D, (total, score) -> total + {surprisal_expr})"
    binned_counts = (
        scored_df.groupBy(*aliased_columns(level=f"round(log1p({evidence_expr}), 2)"))
        .agg(*aliased_columns(toxic="sum(toxic)", documents="count(*)"))
        .toArrow()
        .sort_by("level")
    )
    return fit_univariate_logistic(
        *(column.to_numpy() for column in binned_counts.columns)
    )
