import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import frames, near_duplicates, queries, queries_sql
from riskloom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from riskloom.llm.signatures import ShingleSets
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    edge_case_rows,
    create_docs_df,
    generate_words,
    ngrams,
    spaced_words,
    generate_text,
)


def brute_force_near_dedup(rows):
    shingle_sets = {}
    for doc_id, text in rows:
        words = spaced_words(text, fold=True)
        shingle_sets[doc_id] = set(ngrams(words, min(5, len(words))))
    shingle_sets.pop(None, None)
    groups = {doc_id: doc_id for doc_id in shingle_sets}
    for (a, left), (b, right) in itertools.combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap):
            low, high = sorted((groups[a], groups[b]))
            groups = {
                doc_id: low if group == high else group
                for doc_id, group in groups.items()
            }
    return sorted(
        (n, len(shingle_sets[n]), groups[n], n == groups[n]) for n in shingle_sets
    )


def generate_numbered_text(prefix, start, stop):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


@pytest.mark.parametrize("shingles", [4, 40, 4000])
def test_minhash_signatures_estimate_jaccard_similarity(shingles):
    sizes = shingles, 3 * shingles // 4
    texts = [
        generate_numbered_text(f"w{pair}_", 0, size + 4)
        for pair in range(20)
        for size in sizes
    ]
    signatures = ShingleSets(pa.array(texts), 5).signatures(240)
    assert np.mean(signatures[0::2] == signatures[1::2]) == pytest.approx(
        0.75, abs=0.04
    )
    assert (
        ShingleSets(pa.array(["", texts[3]]), 5).signatures(240) == signatures[3]
    ).all()


def test_groups_match_brute_force_without_broadcast_joins(spark, monkeypatch):
    monkeypatch.setattr(frames, "MOST_BROADCAST_ROWS", 0)
    monkeypatch.setattr(near_duplicates, "_LINKS_PER_TASK", 150)
    rng = random.Random(0)
    base = generate_words(1, 120)
    texts = [
        " ".join(w if rng.random() > 0.03 else f"x{n}" for w in base) for n in range(60)
    ]
    texts += [f"{generate_text(2, 60)} {generate_text(100 + n, n)}" for n in range(60)]
    texts += [generate_numbered_text("chain", 10 * n, 10 * n + 100) for n in range(12)]
    texts += [
        generate_numbered_text("at", 0, 104),
        generate_numbered_text("at", 0, 79),
        generate_numbered_text("under", 0, 104),
    ]
    texts += [
        generate_numbered_text("under", 0, 78),
        "Two  WORDS",
        "two words",
        "TWO WÖRDS",
        "two wörds",
    ]
    texts += [generate_text(3, 30)] * 60
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[1]),
        *edge_case_rows(),
        (9100, ""),
    ]
    actual = group_near_duplicates(create_docs_df(spark, rows)).collect()
    assert sorted(map(tuple, actual)) == brute_force_near_dedup(rows)


@pytest.mark.parametrize("trial_from", [0, near_duplicates._WORTH_A_TRIAL])
def test_finds_duplicate_pairs_not_linked_to_bucket_hub(spark, monkeypatch, trial_from):
    """The common prefix is too short to match on; groups of three share a variable-length suffix."""
    monkeypatch.setattr(near_duplicates, "_WORTH_A_TRIAL", trial_from)
    suffixes = (
        f"{generate_numbered_text(f'set{n // 3}_', 0, 24 + n // 3 % 4)} {generate_numbered_text(f'own{n}_', 0, 18 + n % 7)}"
        for n in range(90)
    )
    rows = list(
        enumerate(
            f"{generate_numbered_text('all', 0, 104)} {suffix}" for suffix in suffixes
        )
    )
    minhashes = ShingleSets(pa.array([text for _, text in rows]), 5).signatures(1)[:, 0]
    bucket_rows = [
        row
        for row, value in zip(rows, minhashes, strict=True)
        if value == minhashes.max()
    ]
    actual = group_near_duplicates(
        create_docs_df(spark, bucket_rows), bands=1, band_rows=1
    ).collect()
    assert len(bucket_rows) > 20 and sorted(
        map(tuple, actual)
    ) == brute_force_near_dedup(bucket_rows)


def test_keeps_longest_text_for_duplicate_ids(spark):
    kept_rows = [
        (1, generate_text(1, 40)),
        (2, "b"),
        (3, None),
        (None, "c"),
        (None, "c"),
    ]
    dropped_rows = [
        (1, None),
        (1, "short"),
        (2, "a"),
        (3, None),
        (4, generate_text(1, 40)),
    ]
    docs = create_docs_df(spark, dropped_rows + kept_rows).selectExpr(
        "map('k', 1) AS `a.b`", "*"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert (
        sorted(map(tuple, deduped_df.select("doc_id", "text").collect()), key=str)
        == kept_rows
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(create_docs_df(spark, [])).collect() == []


def test_report_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.near_dedup(spark, data_dir), queries_sql.NEAR_DEDUP, data_dir
    )
