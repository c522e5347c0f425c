"""Reports that run each corpus operator on its full input table in a data directory.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Long outputs
are reported as digests, which is enough to compare two runs.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import double, aliased_columns
from riskloom.llm import bpe, neighbours, pii, quality, toxicity, warc
from riskloom.llm.decontamination import find_benchmark_passages
from riskloom.llm.license_texts import BASE_PHRASES
from riskloom.llm.licenses import scan_licenses
from riskloom.llm.near_duplicates import group_near_duplicates
from riskloom.llm.pii_examples import generate_synthetic_examples
from riskloom.llm.pii_patterns import PII_KINDS
from riskloom.llm.substrings import remove_repeated_windows
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import new_run_dir

VOCABULARY_FILE = "word_bpe_49k.json"
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
# Selects the 20% of documents whose labels are excluded from training.
IS_HELD_OUT = "crc32(binary(string(doc_id))) % 5 = 0"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, repartitioning it if it has only a few files."""
    return read_table(spark, data_dir, "documents", spread_by="doc_id")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of the documents that are not held out."""
    return read_table(spark, data_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the word-level vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels, best score and base phrase match positions."""
    base_matches_expr = (
        f"filter(matches, match -> match.template < {len(BASE_PHRASES)}) AS base"
    )
    scanned_df = scan_licenses(documents(spark, data_dir)).selectExpr(
        "*", base_matches_expr
    )
    return scanned_df.select(
        "doc_id",
        *aliased_columns(
            n_words="bigint(n_words)",
            n_base="bigint(size(base))",
            first_word="bigint(array_min(base.start))",
            last_word="bigint(array_max(base.start))",
            base_labels=_join_sorted_distinct("base.label"),
            labels=_join_sorted_distinct("matches.label"),
            score="coalesce(array_max(matches.score), 0D)",
        ),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC (duplicate payloads as revisits) and report the records read back."""
    archive_dir = new_run_dir(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages", spread_by="page_id"), archive_dir
    )
    content_length_expr = "bigint(http_headers['content-length'])"
    return warc.read_archives(spark, archive_dir).select(
        *aliased_columns(
            page_id="bigint(headers['page-id'])",
            payload_bytes=f"if(record_type = 'revisit', {content_length_expr}, length(payload))",
            payload_digest="substring_index(payload_digest, ':', -1)",
            record_type="record_type",
            refers_to="bigint(headers['refers-to-page-id'])",
        )
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings_df),
        embeddings_df.filter("vec_id % 20 = 0"),
        20,
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    tokenised_df = bpe.round_trip(
        documents(spark, data_dir), load_default_vocabulary(tokenizer_dir)
    )
    return tokenised_df.select(
        "doc_id",
        *aliased_columns(
            n_tokens="bigint(size(token_ids))",
            ids_sha256="sha2(concat_ws(' ', cast(token_ids AS array<string>)), 256)",
            decoded_sha256="sha2(decoded, 256)",
        ),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans in each document, with counts and a digest of the exact matches."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')"

    tagger = pii.fit_tagger(generate_synthetic_examples(spark))
    tagged_df = pii.with_personal_data(documents(spark, data_dir), tagger).selectExpr(
        "doc_id", "personal_data", "filter(personal_data, s -> s.exact) AS base"
    )
    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(base, s -> s.kind = '{kind}')))"
        for kind in PII_KINDS
    }
    return tagged_df.select(
        "doc_id",
        *aliased_columns(
            **count_exprs, base_sha256=f"sha2({format_spans('base')}, 256)"
        ),
        *aliased_columns(spans=format_spans("personal_data")),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on positive labels and the unlabelled corpus."""
    profiles_df = quality.build_profile_table(documents(spark, data_dir))
    model = quality.fit_quality(
        profiles_df, training_labels(spark, data_dir).filter("quality = 1")
    )
    return _select_predictions(
        quality.score_profiles(profiles_df, model), "quality_score", MIN_QUALITY
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents; report word counts and a text digest."""
    deduplicated_df = remove_repeated_windows(read_table(spark, data_dir, "documents"))
    return deduplicated_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and whether the document is kept."""
    return group_near_duplicates(documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity from its statistically significant passages."""
    docs_df = documents(spark, data_dir)
    model = toxicity.fit_toxicity(docs_df, training_labels(spark, data_dir))
    return _select_predictions(
        toxicity.with_toxicity(docs_df, model), "toxicity_score", MIN_TOXICITY
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items match."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return find_benchmark_passages(documents(spark, data_dir), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        *aliased_columns(
            n_items="bigint(size(item_ids))",
            items_sha256=f"sha2({_join_sorted_distinct('cast(item_ids AS array<string>)')}, 256)",
            contaminated="n_hit > 0",
        ),
    )


def _join_sorted_distinct(array_expr: str) -> str:
    return f"array_join(array_sort(array_distinct({array_expr})), ',')"


def _select_predictions(
    scored_df: DataFrame, score_col: str, threshold: float
) -> DataFrame:
    predicted_expr = f"int({score_col} >= {double(threshold)})"
    return scored_df.select(
        "doc_id",
        *aliased_columns(
            held_out=IS_HELD_OUT, score=score_col, predicted=predicted_expr
        ),
    )
