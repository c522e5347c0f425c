import pytest

from riskloom.llm import queries
from riskloom.llm.license_texts import BASE_PHRASES, LICENSE_NOTICES, LicenseTemplate
from riskloom.llm.licenses import scan_licenses
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    edge_case_rows,
    create_docs_df,
    plain_words,
    ngrams,
    generate_text,
)

MIT_NOTICE = next(notice for notice in LICENSE_NOTICES if notice.label == "mit")


def find_base_phrase_positions(text):
    words = plain_words(text)
    return sorted(
        (pos, label)
        for label, phrase in BASE_PHRASES
        for pos, ngram in enumerate(ngrams(words, len(phrase.split())))
        if " ".join(ngram) == phrase
    )


def test_finds_all_phrase_occurrences(spark):
    rows = [
        (1, "CC BY-NC cc by nc, cc_by_nc"),
        (
            2,
            "under the the MIT license; under the MIT licensed; apache license version 20",
        ),
        (
            3,
            generate_text(3, 30_000)
            + " Apache\nLicense, Version 2.0 under the mit license",
        ),
        (4, "cc by ncé under the mİt license"),
        (4, "cc by nc"),
        (None, "cc by nc"),
        *edge_case_rows(),
    ]
    results = scan_licenses(
        create_docs_df(spark, rows + rows[:2]), BASE_PHRASES
    ).collect()
    actual = [
        (r.doc_id, r.n_words, [(m.start, m.label) for m in r.matches]) for r in results
    ]
    expected = [
        (doc_id, len(plain_words(text)), find_base_phrase_positions(text))
        for doc_id, text in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_notice_with_insertions_and_deletions_yields_single_match(spark):
    words = plain_words(MIT_NOTICE.text)
    edited = words[:12] + ["quite", "freely"] + words[12:30] + words[31:]
    shuffled = words[36:] + words[24:36] + words[12:24] + words[:12]
    texts = [["intro", *edited, "outro"], words + words, words[:20], shuffled]
    docs_df = create_docs_df(spark, list(enumerate(map(" ".join, texts))))
    matches = {
        row.doc_id: row.matches
        for row in scan_licenses(docs_df, [MIT_NOTICE]).collect()
    }
    assert [(m.start, m.stop) for m in matches[0]] == [(1, 1 + len(edited))]
    assert matches[0][0].score == pytest.approx(1 - 3 / len(edited))
    assert [(m.start, m.score) for m in matches[1]] == [(0, 1), (len(words), 1)]
    assert matches[2] == matches[3] == []


def test_handles_empty_table_and_rejects_short_template(spark):
    assert scan_licenses(create_docs_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="a template has"):
        scan_licenses(create_docs_df(spark, []), [LicenseTemplate("short", "cc by")])


def test_report_matches_brute_force_and_uses_no_python_udfs(spark, data_dir):
    report_df = queries.license_scan(spark, data_dir)
    assert not any(
        name in get_physical_plan(report_df)
        for name in ("Python", "Arrow", "Pandas", "RDD")
    )
    texts = dict(queries.documents(spark, data_dir).select("doc_id", "text").collect())
    for row in report_df.collect():
        matches = find_base_phrase_positions(texts.pop(row.doc_id))
        starts = [pos for pos, _ in matches] or [None]
        labels = {label for _, label in matches}
        assert (row.n_base, row.first_word, row.last_word) == (
            len(matches),
            starts[0],
            starts[-1],
        )
        assert row.base_labels == ",".join(sorted(labels)) and labels <= set(
            row.labels.split(",")
        )
        assert (0 < row.score <= 1) == bool(row.labels)
    assert not texts
