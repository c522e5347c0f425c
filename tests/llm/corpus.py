"""Small synthetic corpora and reference implementations of the operators' word tokenization."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import with_columns
from riskloom.sources.tables import create_local_df

# Column names the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = (
    "words n_words text_key at gram template score matches block size high low bucket buckets "
    "token probes profile whole masked quality_score toxicity_score toxic token_ids decoded "
    "personal_data component_id kept root count a b family payload content salt original code"
).split()

_SYLLABLES = "ta ri mo sen ul ké dar vi lo ne".split()
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(seed: int, count: int) -> list[str]:
    """Generate synthetic words that form sentences. Different seeds share no long passage."""
    rng, words = random.Random(seed), []
    for _ in range(count):
        syllables = rng.choices(_SYLLABLES, k=rng.randint(2, 4))
        word = (
            rng.choice(["the", "of", "in"])
            if rng.random() < 0.3
            else "".join(syllables)
        )
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + rng.choices(["", ",", "."], [18, 1, 2])[0])
    return words


def generate_text(seed: int, count: int) -> str:
    return " ".join(generate_words(seed, count))


def edge_case_rows(first_id: int = 9000, long_words: int = 60_000) -> list[tuple]:
    """Return rows with null, empty, whitespace-only, one-word, non-ASCII and very long text."""
    texts = [
        None,
        "",
        " \t\n",
        "x",
        "Ünï cödé 漢字 😀 \x00 İ",
        generate_text(first_id, long_words),
    ]
    return list(enumerate(texts, first_id))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return with_columns(df, **dict.fromkeys(CONFLICTING_COLUMNS, "'extra'"))


def create_docs_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples and add all ``CONFLICTING_COLUMNS``."""
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    return with_conflicting_columns(
        create_local_df(spark, records, {"doc_id": "bigint", "text": "string"})
    )


def spaced_words(text: str | None, fold: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if fold else {}),
    )


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def ngrams(words: list[str], size: int) -> list[tuple]:
    return list(zip(*(words[offset:] for offset in range(size)), strict=False))
