"""Payment graph algorithms: connected components, temporal reachability and cash-out matching.

Each iteration is materialized to a scratch table, so losing an executor costs at most one iteration.
Skew from high-degree accounts is handled by partial aggregation in group-bys and salting in joins.
"""

import functools
import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from riskloom.functions.sql import aliased_columns, with_columns
from riskloom.operators.skew import HotKeys
from riskloom.sources.tables import materialize_with_count, materialize

# Number of Arrow batches of edges that a task processes at once; this bounds its memory use.
CHUNK_BATCHES = 50
# Materialize the visited set after this many search levels to keep the query plan small.
LEVELS_PER_MERGE = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``account`` in the undirected edges (``a``, ``b``) with its ``component``.

    Each account is merged into its candidate with the lowest hash, and contraction repeats until no
    edges remain. Even with only direct neighbours as candidates, the graph shrinks by a constant
    factor per iteration, so a chain of any length takes O(log n) iterations (Bögeholz,
    Brand and Todor, "In-database connected component analysis", ICDE 2020).
    """
    merges, num_edges = [], None
    while num_edges != 0:
        candidates = _find_merge_candidates(edges, seed=len(merges))
        labels = candidates.groupBy("account").agg(
            *aliased_columns(
                component="min_by(offer, rank)", disputed="min(offer) != max(offer)"
            )
        )
        observation = Observation()
        labels = labels.observe(
            observation, *aliased_columns(disagree="bool_or(disputed)")
        ).drop("disputed")
        merges.append(materialize(labels, "merges"))
        if not observation.get["disagree"]:
            break
        contracted = _relabel_accounts(edges, ["a", "b"], merges[-1]).filter("a != b")
        distinct_edges = contracted.select(
            *aliased_columns(a="least(a, b)", b="greatest(a, b)")
        ).distinct()
        edges, num_edges = materialize_with_count(distinct_edges, "links")
    return functools.reduce(
        lambda acc, mapping: _relabel_accounts(mapping, ["component"], acc),
        reversed(merges),
    )


def _find_merge_candidates(edges: DataFrame, seed: int) -> DataFrame:
    """Find the lowest-hash account connected to each ``account`` within each chunk of edges."""
    chunk_batches = CHUNK_BATCHES

    def find_roots(a: np.ndarray, b: np.ndarray, num_vertices: int) -> np.ndarray:
        """Return each vertex's lowest connected vertex, using root hooking and path compression."""
        parent = np.arange(num_vertices)
        while (parent[a] != parent[b]).any():
            np.minimum.at(
                parent, np.r_[parent[a], parent[b]], np.r_[parent[b], parent[a]]
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        return parent

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in map(
            pa.Table.from_batches, itertools.batched(batches, chunk_batches)
        ):
            endpoints = chunk["ends"].combine_chunks().flatten().dictionary_encode()
            hashes = np.empty(len(endpoints.dictionary), np.int64)
            hashes[endpoints.indices] = chunk["ranks"].combine_chunks().flatten()
            hash_order = np.argsort(hashes)
            a, b = np.argsort(hash_order)[endpoints.indices].reshape(-1, 2).T
            roots = hash_order[find_roots(a, b, len(hashes))]
            columns = {
                "account": endpoints.dictionary.take(hash_order),
                "offer": endpoints.dictionary.take(roots),
            }
            yield pa.record_batch(columns | {"rank": hashes[roots]})

    hashes_expr = f"array(xxhash64(a, {seed}), xxhash64(b, {seed}))"
    hashed_edges = edges.select(*aliased_columns(ends="array(a, b)", ranks=hashes_expr))
    account_dtype = dict(edges.dtypes)["a"]
    return hashed_edges.mapInArrow(
        generate_candidates,
        f"account {account_dtype}, offer {account_dtype}, rank bigint",
    )


def _relabel_accounts(
    rows: DataFrame, columns: Sequence[str], merges: DataFrame
) -> DataFrame:
    """Replace the accounts in ``columns`` with their component in ``merges``, where one exists."""
    relabelled = rows
    for column in columns:
        mapping = merges.selectExpr(f"account AS {column}", "component AS _target")
        joined = HotKeys(rows, [column]).join(relabelled, mapping, "left")
        relabelled = with_columns(
            joined, **{column: f"coalesce(_target, {column})"}
        ).drop("_target")
    return relabelled


def find_reachable_accounts(
    sources: DataFrame, transfers: DataFrame, max_wait: int
) -> DataFrame:
    """Return each (``account``, ``step``) vertex that funds can reach, with the minimum ``hops``.

    ``sources`` are the first hop. Funds follow a transfer (``sender``, ``account``, ``step``)
    made at most ``max_wait`` steps after they reached the sender.

    A vertex with in-degree 1 is a fixed distance from its nearest upstream source or merge point,
    which is found by pointer doubling. The search therefore takes one iteration per merge point on
    a path rather than per hop. It stops when no distance improves, with no limit on path length.
    """
    source_vertices = sources.selectExpr(
        "struct(account, step) AS place", "1L AS hops"
    ).distinct()
    frontier, frontier_size = materialize_with_count(source_vertices, "hop")
    edges = _build_temporal_edges(sources, transfers, max_wait).join(
        frontier, "place", "left_anti"
    )
    edges = materialize(edges, "ways")
    chains = _compress_chains(edges)
    shortcut_edges = (
        edges.join(chains, "place", "left_anti")
        .join(chains.withColumnRenamed("place", "origin"), "origin", "left")
        .groupBy("place", *aliased_columns(origin="coalesce(anchor, origin)"))
        .agg(*aliased_columns(length="min(coalesce(behind, 0)) + 1"))
    )
    shortcut_edges = materialize(shortcut_edges, "jumps")
    visited = frontier
    level = 0
    while frontier_size:
        candidates = shortcut_edges.join(
            frontier.toDF("origin", "hops"), "origin"
        ).groupBy("place")
        improved = candidates.agg(*aliased_columns(hops="min(hops + length)")).join(
            visited.toDF("known", "fewest"),
            expr("place = known AND fewest <= hops"),
            "left_anti",
        )
        frontier, frontier_size = materialize_with_count(improved, "hop")
        visited = visited.union(frontier)
        level = level + 1
        if level % LEVELS_PER_MERGE == 0:
            visited = materialize(visited, "reached")
    anchor_distances = visited.groupBy("place").agg(*aliased_columns(hops="min(hops)"))
    reachable_chains = chains.join(anchor_distances.toDF("anchor", "hops"), "anchor")
    distances = anchor_distances.union(
        reachable_chains.selectExpr("place", "hops + behind")
    )
    return distances.selectExpr("place.*", "int(hops) AS hops")


def _build_temporal_edges(
    sources: DataFrame, transfers: DataFrame, max_wait: int
) -> DataFrame:
    """Build distinct ``origin`` to ``place`` edges, one per transfer and wait, without self-loops.

    Transfers that do not follow an inflow to their sender are filtered out once, up front.
    """
    bucket_expr = _step_bucket("step", max_wait)
    outflows = transfers.selectExpr(
        "sender", "account", "step", f"{bucket_expr} AS period"
    )
    vertices = (
        sources.select("account", "step")
        .union(transfers.select("account", "step"))
        .distinct()
    )
    origins = vertices.selectExpr(
        "account AS sender",
        "struct(account, step) AS origin",
        f"explode(array({bucket_expr}, {bucket_expr} + 1)) AS period",
    )
    within_max_wait = f"bigint(step) - origin.step BETWEEN 0 AND {max_wait}"
    joined = HotKeys(outflows, ["sender", "period"]).join(
        outflows.distinct(), origins, where=within_max_wait
    )
    return joined.selectExpr("struct(account, step) AS place", "origin").filter(
        "place != origin"
    )


def _compress_chains(edges: DataFrame) -> DataFrame:
    """Map each vertex (``place``) with in-degree 1 to its ``anchor`` and hop distance (``behind``).

    The anchor is the nearest ancestor whose in-degree is not 1. Vertices on a cycle with no entry
    point have no anchor and are dropped as unreachable.
    """
    chains = (
        edges.groupBy("place")
        .agg(*aliased_columns(anchor="min(origin)", behind="count(*)"))
        .filter("behind = 1")
        .selectExpr("*", "false AS anchored")
    )
    prev_unanchored_count = None
    while True:
        ancestors = chains.toDF("anchor", "next_anchor", "gap", "next_anchored")
        doubled = chains.join(ancestors, "anchor", "left").selectExpr(
            "place",
            "coalesce(next_anchor, anchor) AS anchor",
            "behind + coalesce(gap, 0) AS behind",
            "coalesce(next_anchored, true) AS anchored",
        )
        observation = Observation()
        chains = materialize(
            doubled.observe(observation, *aliased_columns(n="count_if(NOT anchored)")),
            "chains",
        )
        if observation.get["n"] in (0, prev_unanchored_count):
            return chains.filter("anchored").drop("anchored")
        prev_unanchored_count = observation.get["n"]


def match_first_outflows(
    inflows: DataFrame, outflows: DataFrame, max_wait: int
) -> DataFrame:
    """Match each inflow to the first outflow at or after it with the same account and amount.

    Both inputs have ``doc_id``, ``account``, ``amount`` and ``step``. The result contains the inflows
    matched within ``max_wait`` steps, with ``match_id``, ``wait`` and the number of ``matches``.
    Outflows are pre-aggregated by step, which bounds the join fan-out regardless of how often a
    payment is repeated.
    """
    outflows_by_step = outflows.groupBy(
        "account", "amount", *aliased_columns(match_step="step")
    ).agg(*aliased_columns(match_id="min(doc_id)", copies="count(*)"))
    bucket_expr = _step_bucket("match_step", max_wait)
    candidates = outflows_by_step.selectExpr(
        "*", f"explode(array({bucket_expr} - 1, {bucket_expr})) AS period"
    )
    bucketed_inflows = inflows.selectExpr(
        "*", f"{_step_bucket('step', max_wait)} AS period"
    )
    return (
        HotKeys(bucketed_inflows, ["account", "amount", "period"])
        .join(
            bucketed_inflows,
            candidates,
            where=f"bigint(match_step) - step BETWEEN 0 AND {max_wait}",
        )
        .groupBy("doc_id", "account", "amount")
        .agg(
            *aliased_columns(
                match_id="min_by(match_id, match_step)",
                wait="min(match_step - step)",
                matches="sum(copies)",
            )
        )
    )


def _step_bucket(step: str, max_wait: int) -> str:
    """Return SQL for a time bucket sized so any allowed wait ends in the same bucket or the next.

    As a join key, it limits a range join to two buckets instead of an account's full history.
    """
    return f"floor({step} / {max_wait + 1})"
