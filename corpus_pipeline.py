"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes the session, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns.
Every stage accepts empty input, null and empty text, duplicate rows and extra columns; see the
underlying operator for how each case is handled.

Usage: ``spark-submit corpus_pipeline.py --data FOLDER --output FOLDER``.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, size

from riskloom.errors import CheckpointError
from riskloom.llm import bpe, pii, quality
from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.near_duplicates import drop_near_duplicates
from riskloom.llm.pii_examples import generate_synthetic_examples
from riskloom.llm.queries import (
    MIN_QUALITY,
    load_default_vocabulary,
    documents,
    training_labels,
)
from riskloom.session import get_session
from riskloom.sources.files import Location
from riskloom.sources.tables import read_table, write_table
from riskloom.sources.workspace import new_run_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier and drop low-quality documents. Keeps all rows if none is labelled good."""
    positive_labels = training_labels(spark, sf_dir).filter("quality = 1")
    model = quality.fit_quality(quality.build_profile_table(docs), positive_labels)
    return quality.drop_low_quality(docs, model, MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column exists."""
    masked = pii.redact(docs, pii.fit_tagger(generate_synthetic_examples(spark)))
    if "n_chars" not in docs.columns:
        return masked
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", coalesce(length, "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and the token count, ``n_tokens``."""
    encoded = bpe.encode(docs, load_default_vocabulary()).drop("text")
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result under ``output``.

    ``output`` defaults to a new directory in the shared workspace. Each completed stage writes a
    ``NAME.json`` manifest with its ``table`` and ``rows`` count. A rerun with the same data and
    output resumes after the last completed stage and never reads an interrupted stage's output.
    """
    output_dir = Location(spark, output or new_run_dir(spark, "corpus"))
    docs = documents(spark, sf_dir)
    source = str(Location(spark, sf_dir))
    for name, stage in STAGES:
        manifest_path = output_dir / f"{name}.json"
        if not manifest_path.exists():
            table = f"{name}-{uuid.uuid4().hex}"
            stage_df = write_table(stage(spark, docs, sf_dir), str(output_dir / table))
            manifest_path.create_json(
                {"source": source, "table": table, "rows": stage_df.count()}
            )
        manifest = manifest_path.read_json()
        if manifest["source"] != source:
            raise CheckpointError(
                f"{manifest_path} was made from {manifest['source']}, not {source}"
            )
        source = manifest["table"]
        docs = spark.read.parquet(str(output_dir / source))
    return docs


def main() -> None:
    """Run or resume the pipeline, then print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "--data", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a run to resume"
    )
    args = parser.parse_args()
    spark = get_session("corpus pipeline")
    run(spark, args.data, args.output)
    output_dir = Location(spark, args.output)
    for name, _ in STAGES:
        manifest = (output_dir / f"{name}.json").read_json()
        print(f"{name}: {manifest['rows']} rows in {output_dir / manifest['table']}")


if __name__ == "__main__":
    main()
