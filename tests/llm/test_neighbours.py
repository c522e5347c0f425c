import math

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import queries
from riskloom.llm.neighbours import Quantiser, build_index, search
from tests.llm.corpus import with_conflicting_columns


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    )


def recall(results, vectors, k):
    """Validate the scores and ranking, then return recall@k against an exact search."""
    hits = 0
    for query_id in {row.query_id for row in results}:
        scores = {
            n: float(np.dot(v, vectors[query_id]))
            for n, v in vectors.items()
            if n != query_id
        }
        top_k = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in top_k] == list(range(1, k + 1))
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in top_k] == pytest.approx(
            [scores[r.vec_id] for r in top_k], 1e-12
        )
        hits += len(
            {row.vec_id for row in top_k} & set(sorted(scores, key=scores.get)[-k:])
        )
    return hits / len(results)


def test_estimates_are_unbiased_and_mostly_within_error_bounds():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((4000, 48))
    query = np.full(48, 48**-0.5)
    rotation = np.linalg.qr(rng.standard_normal((128, 48)))[0].T
    code, scale, error = (
        Quantiser(np.zeros(48), rotation).encode(pa.array(list(vectors))).flatten()
    )
    bits = np.unpackbits(np.frombuffer(b"".join(code.to_pylist()), np.uint8)).reshape(
        -1, 128
    )
    estimates = (2.0 * bits - 1) @ (query @ rotation) * scale.to_numpy()
    z_scores = (estimates - vectors @ query) / error.to_numpy()
    assert abs(z_scores.mean()) < 0.1 and np.mean(z_scores < -2.5) < 0.02


def test_recall_across_blocks_with_varying_vector_norms(spark):
    rng = np.random.default_rng(1)
    matrix = (rng.standard_normal((3000, 40)) + 0.5) * rng.lognormal(0, 0.5, (3000, 1))
    df = create_vectors_df(spark, list(enumerate(matrix.tolist())))
    results = search(
        build_index(df), df.filter("vec_id % 50 = 0"), 10, block_rows=700
    ).collect()
    assert len(results) == 600 and recall(results, dict(enumerate(matrix)), 10) >= 0.98


def test_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(n, [1.0, 2.0]) for n in (3, 1, 2, 1)] + [(4, [-1.0]), (None, [9.0, 9.0])]
    df = create_vectors_df(spark, rows + list(enumerate(invalid_vectors, 10)))
    results = search(
        build_index(df), df.filter("vec_id > 1"), 5, block_rows=2
    ).collect()
    assert [(row.query_id, row.vec_id, row.score) for row in sorted(results)] == [
        *[(2, 1, 5), (2, 3, 5), (2, 4, -1)],
        *[(3, 1, 5), (3, 2, 5), (3, 4, -1)],
        *[(4, 1, -1), (4, 2, -1), (4, 3, -1)],
    ]


def test_ties_are_broken_by_smallest_id(spark):
    df = create_vectors_df(spark, [(n, [0.1, 0.7, 0.3]) for n in range(200)])
    results = search(build_index(df), df.filter("vec_id = 1"), 3).collect()
    assert [row.vec_id for row in sorted(results)] == [0, 2, 3]


def test_empty_input_returns_no_neighbours(spark):
    assert (
        search(
            build_index(create_vectors_df(spark, [])), create_vectors_df(spark, []), 3
        ).collect()
        == []
    )


def test_report_meets_recall_target(spark, small_data_dir):
    embeddings_df = spark.read.parquet(f"{small_data_dir}/embeddings.parquet")
    vectors = dict(embeddings_df.select("vec_id", "embedding").collect())
    results = queries.nearest_neighbours(spark, small_data_dir).collect()
    assert {row.query_id for row in results} == {n for n in vectors if n % 20 == 0}
    assert recall(results, vectors, 20) >= 0.98
