import random

import pytest

from riskloom.llm import decontamination, queries, queries_sql
from riskloom.llm.decontamination import find_benchmark_passages
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    edge_case_rows,
    create_docs_df,
    plain_words,
    generate_words,
    ngrams,
    generate_text,
)


def create_items_df(spark, rows):
    return create_docs_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def brute_force_decontaminate(rows, items):
    ngram_index = {}
    for item_id, text in items:
        for ngram in ngrams(plain_words(text), min(10, len(plain_words(text)))):
            ngram_index.setdefault(ngram, set()).update({item_id} - {None})
    for doc_id, text in set(rows):
        words = plain_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in set(map(len, ngram_index)):
            for pos, ngram in enumerate(ngrams(words, size)):
                if ngram in ngram_index:
                    matched_positions.update(range(pos, pos + size))
                    matched_item_ids |= ngram_index[ngram]
        yield doc_id, len(words), len(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize("filter_bits", [256, decontamination.MOST_FILTER_BITS])
def test_matches_brute_force_regardless_of_filter_saturation(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "MOST_FILTER_BITS", filter_bits)
    rng = random.Random(0)
    question = generate_words(1, 40)
    items = [(n, " ".join(rng.choices("ab", k=n))) for n in range(4, 14)]
    items += [
        (20, " ".join(question)),
        (21, " ".join(question[5:20])),
        (22, "Rare"),
        (23, "x-y"),
    ]
    items += [(24, None), (25, "?!"), (None, "no id at all"), items[0]]
    rows = [(n, " ".join(rng.choices("aB", k=rng.randrange(30)))) for n in range(60)]
    rows += [
        (n, " ".join(question[8 : n - 60]).replace("t", "T")) for n in (77, 78, 90)
    ]
    rows += [(100, "rare, RARE x y"), (100, "no id at all"), (None, "x.y"), rows[0]]
    rows += [
        *edge_case_rows(long_words=10),
        (101, f"{generate_text(2, 30_000)} {items[10][1]}"),
    ]
    result_df = find_benchmark_passages(
        create_docs_df(spark, rows), create_items_df(spark, items)
    ).drop("spans")
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(
        brute_force_decontaminate(rows, items), key=str
    )


def test_partial_containment_tolerates_single_word_substitution(spark):
    words = [f"w{pos}" for pos in range(10)]
    rows = [
        (n, " ".join(["so", *words[:n], "changed", *words[n + 1 :]])) for n in range(10)
    ]
    rows += [(10, "w0 w1 no w3 w4 w5 no w7 w8 w9"), (11, " ".join(words[1:]))]
    items_df = create_items_df(spark, [(1, " ".join(words))])
    result_df = find_benchmark_passages(
        create_docs_df(spark, rows), items_df, containment=0.6
    )
    spans = {row.doc_id: list(map(tuple, row.spans)) for row in result_df.collect()}
    assert spans == {n: [(1, 11)] if n < 10 else [] for n in range(12)}


def test_empty_tables(spark):
    rows = [(1, "some words")]
    assert (
        find_benchmark_passages(
            create_docs_df(spark, []), create_items_df(spark, rows)
        ).collect()
        == []
    )
    results = find_benchmark_passages(
        create_docs_df(spark, rows), create_items_df(spark, [])
    ).collect()
    assert list(map(tuple, results)) == [(1, 2, 0, [], [])]


def test_report_matches_reference_sql(spark, data_dir):
    report_df = queries.decontamination(spark, data_dir)
    assert_matches_sql(report_df, queries_sql.DECONTAMINATION, data_dir)
