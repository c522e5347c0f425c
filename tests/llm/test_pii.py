"""All names, numbers and keys in these tests are synthetic."""

import hashlib
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import pii, queries
from riskloom.llm.crf import LinearChainCRF, PackedSequences
from riskloom.llm.pii_examples import generate_synthetic_examples
from riskloom.llm.pii_patterns import PII_KINDS, find_pattern_spans
from tests.llm.corpus import edge_case_rows, create_docs_df, generate_text

TEXT_FRAGMENTS = [
    "a",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "255",
    "256",
    "0007",
    "b.c",
    "1.2",
    "é",
]


def digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    doubled = [d * 2 if i % 2 else d for i, d in enumerate(digits(text)[::-1])]
    return (
        13 <= len(doubled) <= 19
        and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def brute_force_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.fit_tagger(generate_synthetic_examples(spark))


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "4111 1111 1111 1111"]), max_size=16
    ).map("".join)
)
def test_pattern_spans_match_reference_regexes(text):
    assert list(find_pattern_spans(text)) == brute_force_pii_spans(text)


def test_adversarial_inputs_are_scanned_in_linear_time():
    for text in (
        "a" * 300_000 + "@",
        "1" * 300_000,
        "a@" * 100_000,
        "+1" + " " * 300_000,
    ):
        assert list(find_pattern_spans(text)) == []


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 5, 2, 5])
    crf = LinearChainCRF(rng.standard_normal((7, 3)), rng.standard_normal((3, 3)))
    features = rng.integers(7, size=(2, lengths.sum()))
    best_labels, marginals = [], []
    for scores in np.split(crf.item_scores(features), lengths.cumsum()[:-1]):
        paths = np.array(list(itertools.product(range(3), repeat=len(scores))))
        totals = scores[np.arange(len(scores)), paths].sum(axis=1)
        weights = np.exp(
            totals + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        best_labels += paths[weights.argmax()].tolist()
        marginals.append(np.tensordot(weights / weights.sum(), np.eye(3)[paths], 1))
    packed = PackedSequences(lengths)
    assert crf.decode(features, lengths).tolist() == best_labels
    actual, _ = crf.marginals(features[:, packed.order], packed)
    assert actual == pytest.approx(np.vstack(marginals)[packed.order])


def test_precision_and_recall_on_held_out_examples(spark, tagger):
    rows = generate_synthetic_examples(spark, seed=1).collect()
    expected = {(i, *span) for i, row in enumerate(rows) for span in row.spans}
    tagged = enumerate(tagger.spans([row.text for row in rows]))
    predicted = {(i, *span[:3]) for i, spans in tagged for span in spans}
    regex_spans = {
        (i, *span)
        for i, row in enumerate(rows)
        for span in brute_force_pii_spans(row.text)
    }
    assert len(predicted & expected) >= 0.95 * len(expected)
    assert len(predicted - expected - regex_spans) <= 0.05 * len(
        predicted - regex_spans
    )


def test_redaction_changes_only_pii(spark, tagger):
    redactions = {
        "😀 Write to jo.1@mail.example.com or Dr. Ada Quill today.": (
            "😀 Write to [EMAIL] or Dr. [PERSON] today."
        ),
        "set password=9f86d081884c7d659a on 10.0.0.1\nthen": "set password=[SECRET] on [IP]\nthen",
        "call 555-010-4477 about 4111 1111 1111 1111.": "call [PHONE] about [CARD].",
        "1.2.3.4@example.org": "[EMAIL]",
        "ask josé.quill@example.org now": "ask [EMAIL] now",
        generate_text(5, 20_000)
        + " a@b.example": generate_text(5, 20_000)
        + " [EMAIL]",
    }
    clean_rows = [
        *edge_case_rows(),
        *[(None, "The Apache License, Version 2.0, of 2004-01-01.")] * 2,
    ]
    docs = create_docs_df(spark, [*enumerate(redactions), *clean_rows])
    redacted_df = pii.redact(docs, tagger)
    assert redacted_df.dtypes == docs.dtypes
    actual = redacted_df.filter("masked = 'extra' AND whole = 'extra'").select(
        "doc_id", "text"
    )
    expected = [*enumerate(redactions.values()), *clean_rows]
    assert sorted(map(tuple, actual.collect()), key=str) == sorted(expected, key=str)


def test_card_detection_requires_valid_luhn_checksum(tagger):
    texts = ["parcel 4111111111111112 left", "paid by 4111111111111111 2031 today"]
    assert [brute_force_pii_spans(text) for text in texts] == [[], []]
    parcel_spans, (card, *_) = tagger.spans(texts)
    assert parcel_spans == []
    assert (card.kind, card.start, card.exact) == ("card", 8, False) and card.stop >= 24


def test_handles_empty_input(spark):
    untrained = pii.fit_tagger(generate_synthetic_examples(spark, count=0))
    assert untrained.spans(["Mr. Quill, a@b.example", ""]) == [
        [("email", 11, 22, True)],
        [],
    ]
    assert untrained.spans([""]) == [[]]
    assert pii.with_personal_data(create_docs_df(spark, []), untrained).collect() == []


def test_report_includes_all_regex_matches(spark, data_dir):
    texts = dict(queries.documents(spark, data_dir).select("doc_id", "text").collect())
    for row in queries.personal_data(spark, data_dir).collect():
        spans = brute_force_pii_spans(texts.pop(row.doc_id))
        serialised = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialised).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in PII_KINDS
        )
        assert set(serialised) <= set(row.spans.split(","))
    assert not texts
