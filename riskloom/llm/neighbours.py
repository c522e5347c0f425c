"""Approximate nearest-neighbour search by inner product, using binary quantisation.

Each vector is mean-centred, randomly rotated and stored as sign bits plus two scalars: a scale that
makes the inner product with the signs an unbiased estimate, and a bound on its error (Gao and Long,
"RaBitQ", SIGMOD 2024). Only vectors whose upper bound reaches a query's current top-k threshold are
scored exactly. Each pair of query block and index block is processed in a task of bounded size.
"""

import functools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.sql import is_finite, aliased_columns, over
from riskloom.llm.frames import with_kernel_columns
from riskloom.llm.words import records, run_start_mask
from riskloom.sources.tables import materialize

_QUERY_BATCH_SIZE = 128


class Quantiser(NamedTuple):
    """The mean vector and a rotation with orthonormal rows that maps embeddings to code space."""

    centre: np.ndarray
    rotation: np.ndarray

    def encode(self, embeddings: pa.Array) -> pa.StructArray:
        """Return packed sign bits, the estimator's scale and its standard error for a unit query."""
        residuals = _to_matrix(embeddings, len(self.centre)) - self.centre
        norms = np.linalg.norm(residuals, axis=1)
        rotated = residuals @ self.rotation
        n_bits = rotated.shape[1]
        l1_norms = np.abs(rotated).sum(axis=1)
        cosine = np.divide(
            l1_norms,
            norms * math.sqrt(n_bits),
            out=np.ones_like(l1_norms),
            where=norms > 0,
        )
        return records(
            code=pa.array(map(bytes, np.packbits(rotated > 0, axis=1)), pa.binary()),
            scale=norms / (cosine * math.sqrt(n_bits)),
            error=norms
            * np.sqrt(np.maximum(1 - cosine**2, 1e-9) / (n_bits - 1))
            / cosine,
        )


class VectorIndex(NamedTuple):
    """Materialized ``vec_id``, ``embedding``, ``code``, ``scale`` and ``error`` for each vector."""

    quantiser: Quantiser
    rows: DataFrame
    size: int


def build_index(vectors: DataFrame, code_bits: int = 256, seed: int = 0) -> VectorIndex:
    """Quantise (``vec_id``, ``embedding``) rows into an index with at least one bit per dimension.

    Rows with a null id are excluded, as are vectors that are null, empty, all zero, or contain a
    null or non-finite value. Shorter vectors are zero-padded. Other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    dimension_stats = (
        valid_vectors.selectExpr("posexplode(embedding)")
        .groupBy("pos")
        .agg(*aliased_columns(total="sum(double(col))", size="count(*)"))
        .collect()
    )
    n_vectors = max((row["size"] for row in dimension_stats), default=0)
    centroid = np.array(
        [row.total / n_vectors for row in sorted(dimension_stats)] or [0.0]
    )
    n_bits = 64 * math.ceil(max(code_bits, len(centroid)) / 64)
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((n_bits, len(centroid)))
    )
    quantiser = Quantiser(centroid, rotation.T)
    schema = "code binary, scale double, error double"
    encoded = with_kernel_columns(valid_vectors, "embedding", quantiser.encode, schema)
    return VectorIndex(quantiser, materialize(encoded, "vector-codes"), n_vectors)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    confidence: float = 2.5,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Queries use the input format of :func:`build_index` and never match their own id. The score is
    the exact inner product in double precision; ties go to the smaller id. A true neighbour is
    missed only if its estimate is more than ``confidence`` standard errors too low. Rows are
    deduplicated by id, keeping the vector whose components have the smallest sum.
    """
    valid_queries = _filter_valid_vectors(queries)
    n_index_blocks = max(math.ceil(index.size / block_rows), 1)
    n_query_blocks = max(math.ceil(valid_queries.count() / block_rows), 1)

    def group_by_block_pair(
        df: DataFrame,
        block_column: str,
        n_blocks: int,
        replica_column: str,
        n_replicas: int,
    ):
        return df.selectExpr(
            "*",
            f"int(pmod(xxhash64(vec_id), {n_blocks})) AS {block_column}",
            f"explode(sequence(0, {n_replicas - 1})) AS {replica_column}",
        ).groupBy("block", "query_block")

    search_block = functools.partial(_search_block, index.quantiser, k, confidence)
    candidates = (
        group_by_block_pair(
            index.rows, "block", n_index_blocks, "query_block", n_query_blocks
        )
        .cogroup(
            group_by_block_pair(
                valid_queries, "query_block", n_query_blocks, "block", n_index_blocks
            )
        )
        .applyInArrow(
            lambda coded, query_block: search_block(coded, query_block),
            "query_id bigint, vec_id bigint, score double",
        )
    )
    rank_expr = f"row_number() {over(['query_id'], 'score DESC, vec_id')} AS rank"
    return candidates.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND forall(embedding, x -> {is_finite('x')})"
        " AND exists(embedding, x -> x != 0)"
    )


def _to_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """Stack vectors as zero-padded rows. Extra dimensions are dropped, as the index is zero there."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :dimensions]


def _deduplicate_by_id(table: pa.Table, dimensions: int) -> tuple[pa.Table, np.ndarray]:
    """Return one row per id, sorted by id, and the corresponding embedding matrix."""
    ids = table["vec_id"].to_numpy()
    matrix = _to_matrix(table["embedding"].combine_chunks(), dimensions)
    order = np.lexsort((matrix.sum(axis=1), ids))
    unique_indices = order[run_start_mask(ids[order])]
    return table.drop_columns("embedding").take(unique_indices), matrix[unique_indices]


def _search_block(
    quantiser: Quantiser, k: int, confidence: float, coded: pa.Table, asked: pa.Table
) -> pa.Table:
    """Return the top ``k`` matches in index block ``coded`` for each query in block ``asked``."""
    coded, vectors = _deduplicate_by_id(coded, len(quantiser.centre))
    asked, queries = _deduplicate_by_id(asked, len(quantiser.centre))
    ids = coded["vec_id"].to_numpy()
    query_ids = asked["vec_id"].to_numpy()
    packed_codes = np.frombuffer(b"".join(coded["code"].to_pylist()), np.uint8)
    signs = (
        np.unpackbits(packed_codes).reshape(-1, quantiser.rotation.shape[1])
        * np.float32(2)
        - 1
    )
    scales = coded["scale"].to_numpy()
    norms = np.linalg.norm(queries, axis=1)
    rounding_tolerance = 1e-12 * np.linalg.norm(quantiser.centre)
    margins = confidence * coded["error"].to_numpy() + rounding_tolerance

    counts = []
    neighbour_ids = [ids[:0]]
    scores = [np.zeros(0)]
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
        unit_queries = queries[batch_slice] / np.maximum(
            norms[batch_slice, None], np.finfo(float).tiny
        )
        products = (unit_queries @ quantiser.rotation).astype(np.float32) @ signs.T
        for query_index, product in enumerate(products, start):
            query = queries[query_index]
            non_self_mask = ids != query_ids[query_index]
            upper_bounds = query @ quantiser.centre + norms[query_index] * (
                product * scales + margins
            )
            top_k, exact_scores = _rerank(
                query,
                vectors,
                np.flatnonzero(non_self_mask),
                upper_bounds[non_self_mask],
                k,
            )
            counts.append(len(top_k))
            neighbour_ids.append(ids[top_k])
            scores.append(exact_scores)
    return pa.table(
        {
            "query_id": np.repeat(query_ids, counts),
            "vec_id": np.concatenate(neighbour_ids),
            "score": np.concatenate(scores),
        }
    )


def _rerank(
    query: np.ndarray,
    vectors: np.ndarray,
    candidates: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Prune candidates by upper bound against a scored shortlist, then rank the rest exactly."""
    if len(candidates) > 2 * k:
        shortlist = np.argpartition(upper_bounds, -2 * k)[-2 * k :]
        keep_mask = upper_bounds >= np.sort(vectors[candidates[shortlist]] @ query)[-k]
        keep_mask[shortlist] = True
        candidates = candidates[keep_mask]
    # Unlike a matrix product, this sums every row in the same order, so equal vectors tie.
    exact_scores = (vectors[candidates] * query).sum(axis=1)
    top_k = np.argsort(-exact_scores, kind="stable")[:k]
    return candidates[top_k], exact_scores[top_k]
