import os

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from riskloom.errors import CheckpointError
from riskloom.llm.queries import VOCABULARY_FILE
from riskloom.sources.tables import write_table
from tests.llm.corpus import create_docs_df, generate_words, generate_text

BENCHMARK_QUESTION = generate_text(777, 25)


@pytest.fixture
def folder(spark, tmp_path):
    labels = spark.range(200).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_QUESTION)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_changes_only_targeted_rows(spark, folder):
    clean = [(n, generate_text(n, 30 + n % 200)) for n in range(300)] + [
        (300, generate_text(300, 30_000))
    ]
    edge_cases = [(None, generate_text(301, 80)), (302, None), (303, "")]
    # Synthetic test data: deliberately corrupted text and a fake email address.
    low_quality = [
        (n, " ### ".join(generate_words(n, 60)).upper()) for n in range(400, 460)
    ]
    duplicates = [(500, clean[150][1] + " again"), (501, clean[7][1]), clean[9]]
    contaminated_row = (600, f"{generate_text(600, 70)} {BENCHMARK_QUESTION}")
    pii_row = (700, f"{generate_text(700, 70)} jo@mail.example.com")
    docs = create_docs_df(
        spark,
        [*clean, *edge_cases, *low_quality, *duplicates, contaminated_row, pii_row],
    )
    docs = docs.selectExpr(
        "*", "bigint(length(text)) AS n_chars", "1 AS `crawl.batch no`"
    )

    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = write_table(stage(spark, docs, folder), f"{folder}/{name}")
        outputs[name] = docs.collect()
    ids = {name: [row.doc_id for row in rows] for name, rows in outputs.items()}
    assert set(ids["quality"]) - {302, 303} == {*range(301), None, 500, 501, 600, 700}
    assert len(ids["near_dedup"]) == len(ids["quality"]) - 3
    assert set(ids["quality"]) - set(ids["near_dedup"]) == {500, 501}
    assert set(ids["near_dedup"]) - set(ids["decontamination"]) == {600}
    (masked,) = set(outputs["pii"]) - set(outputs["decontamination"])
    assert masked.text == f"{generate_text(700, 70)} [EMAIL]" and masked.n_chars == len(
        masked.text
    )

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    expected = {
        row.doc_id: tokenizer.encode(row.text or "").ids for row in outputs["pii"]
    }
    assert {row.doc_id: row.token_ids for row in outputs["bpe"]} == expected


def test_interrupted_run_resumes_after_last_completed_stage(spark, folder, monkeypatch):
    create_docs_df(spark, [(1, "a"), (2, "b"), (3, "c")]).write.parquet(
        f"{folder}/documents.parquet"
    )
    output_dir, calls = f"{folder}/output", []

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.filter("doc_id > 1")

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        if calls.count("second") == 1:
            raise InterruptedError
        return docs.filter("doc_id < 3")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, folder, output_dir)
    assert [
        row.text for row in corpus_pipeline.run(spark, folder, output_dir).collect()
    ] == ["b"]
    assert calls == ["first", "second", "second"]

    create_docs_df(spark, []).write.parquet(f"{folder}/other/documents.parquet")
    with pytest.raises(CheckpointError, match="was made from"):
        corpus_pipeline.run(spark, f"{folder}/other", output_dir)


def test_empty_corpus_returns_no_rows(spark, folder):
    create_docs_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert (
        corpus_pipeline.run(spark, folder).select("doc_id", "token_ids").collect() == []
    )
