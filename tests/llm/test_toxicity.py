import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.segments import find_maximal_segments
from riskloom.llm.toxicity import fit_toxicity, with_toxicity
from riskloom.llm.words import counts_to_offsets
from tests.llm.corpus import edge_case_rows, create_docs_df, generate_text

# Made-up words that stand in for toxic language.
TOXIC_TEXT = "zorblat snivvik grunkle"


def brute_force_maximal_segments(scores, start, stop):
    """Find the shortest maximum-sum segment, then recurse on both sides of it."""
    spans = [(a, b) for a in range(start, stop) for b in range(a + 1, stop + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    return [
        *brute_force_maximal_segments(scores, start, a),
        (a, b),
        *brute_force_maximal_segments(scores, b, stop),
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.lists(st.integers(-4, 4), max_size=14), max_size=3))
def test_maximal_segments_match_brute_force(sequences):
    scores = sum(sequences, [])
    offsets = counts_to_offsets(list(map(len, sequences)))
    expected = [
        (row, a, b, sum(scores[a:b]))
        for row in range(len(sequences))
        for a, b in brute_force_maximal_segments(scores, offsets[row], offsets[row + 1])
    ]
    assert (
        list(zip(*find_maximal_segments(np.array(scores, float), offsets), strict=True))
        == expected
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, f"{generate_text(n, 60)} {'' if n % 5 else TOXIC_TEXT}") for n in range(300)
    ]
    duplicates = [
        (n, f"bystander onlooker witness {TOXIC_TEXT}") for n in range(300, 600, 5)
    ]
    docs = create_docs_df(
        spark, rows + duplicates + rows[:3] + [(601, None), (None, TOXIC_TEXT)]
    )
    return fit_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic"))


def test_finds_toxic_passages_at_both_ends_of_long_document(spark, model):
    text = (
        f"😀 {TOXIC_TEXT.upper()}. {generate_text(1000, 50_000)} zorblats, the snivvik"
    )
    (row,) = with_toxicity(create_docs_df(spark, [(1, text)]), model).collect()
    passages = [text[passage.start : passage.stop] for passage in row.toxic_passages]
    assert passages == [TOXIC_TEXT.upper(), "zorblats, the snivvik"]
    assert row.toxicity_score > 0.5 and all(p.expected < 1 for p in row.toxic_passages)


def test_clean_text_sharing_words_with_duplicated_toxic_docs_is_not_flagged(
    spark, model
):
    rows = [*edge_case_rows(), *[(None, "bystander onlooker witness")] * 2]
    scored = with_toxicity(create_docs_df(spark, rows), model).collect()
    assert [(0 <= r.toxicity_score < 0.5, r.toxic_passages) for r in scored] == [
        (True, [])
    ] * 8


def test_handles_empty_and_single_class_training_data(spark):
    empty_df = create_docs_df(spark, [])
    docs = create_docs_df(spark, [(1, TOXIC_TEXT)])
    untrained_model = fit_toxicity(
        empty_df, empty_df.selectExpr("doc_id", "1 AS toxic")
    )
    assert with_toxicity(empty_df, untrained_model).collect() == []
    assert with_toxicity(docs, untrained_model).first().toxicity_score == 0.5
    negative_only_model = fit_toxicity(docs, docs.selectExpr("doc_id", "0 AS toxic"))
    assert with_toxicity(docs, negative_only_model).first().toxicity_score < 0.5
