"""Tests comparing distributed operators with brute force on inputs with ties and skewed keys."""

import hashlib
import itertools
import math
import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction

import pytest

from riskloom.operators import distances, graph, ordered, ranking, recency, splitting
from riskloom.operators.skew import HotKeys
from riskloom.plans import forensics, ingest
from riskloom.schemas import MESSAGE_SCHEMA, SCORED_TRANSACTION_SCHEMA
from riskloom.sources.tables import create_local_df
from tests import brute_force
from tests.builders import START_TIME, message, records, stored, transaction
from tests.comparison import assert_same_rows

FLOW_SCHEMA = {
    "doc_id": "bigint",
    "account": "string",
    "amount": "double",
    "step": "int",
}
TRANSFER_SCHEMA = {"sender": "string", "account": "string", "step": "int"}
LABELLED_ID_SCHEMA = {"id": "bigint", "isFraud": "int"}


def test_preceding_sums_and_maxima_cross_block_boundaries(spark):
    rng = random.Random(1)
    rows = [
        {"key": n % 2, "at": n - 100, "x": rng.choice([None, *range(n)])}
        for n in range(300)
    ]
    df = create_local_df(
        spark, rng.sample(rows, len(rows)), dict.fromkeys(rows[0], "bigint")
    )
    result_df = ordered.with_preceding_aggregates(
        df,
        ["key"],
        "at",
        "shiftright(at, 4)",
        sums={"total": "x"},
        maxima={"most": "x"},
    )
    for index, row in enumerate(records(result_df, "at")):
        preceding = [
            r["x"]
            for r in rows[:index]
            if r["key"] == row["key"] and r["x"] is not None
        ]
        assert (row["total"], row["most"]) == (
            sum(preceding),
            max(preceding, default=None),
        )


def test_detects_gaps_and_late_messages_across_offset_blocks(spark):
    block_size = 1 << 18
    offsets = [5, 6, block_size - 1, block_size, 3 * block_size + 2]
    messages = [message(offset, None) for offset in offsets] + [
        message(9, None, partition_no=1)
    ]
    messages[3]["sent_at"] = messages[2]["sent_at"] - timedelta(minutes=10)
    messages[4]["sent_at"] = messages[3]["sent_at"] - timedelta(microseconds=1)
    messages_df = create_local_df(spark, messages, MESSAGE_SCHEMA)
    gaps = records(ingest.find_offset_gaps(messages_df), "first_missing")
    assert [(gap["first_missing"], gap["last_missing"]) for gap in gaps] == [
        (7, block_size - 2),
        (block_size + 1, 3 * block_size + 1),
    ]
    assert gaps[1]["arrived_before"] == messages[3]["arrived_at"]
    assert (
        sum(
            day["late"] for day in records(ingest.compute_lateness_metrics(messages_df))
        )
        == 1
    )


@pytest.mark.parametrize("share", [Fraction(1, 2), Fraction(4, 5)])
def test_exact_quantiles(spark, share):
    rng = random.Random(2)
    rows = [
        {
            "smooth": rng.gauss(0, 1e6),
            "tied": float(n % 3),
            "sparse": n if n % 7 == 0 else None,
        }
        for n in range(20_001)
    ]
    df = create_local_df(spark, rows, dict.fromkeys([*rows[0], "empty"], "double"))
    expected = {"empty": None}
    for column in rows[0]:
        values = sorted(row[column] for row in rows if row[column] is not None)
        expected[column] = values[math.ceil(len(values) * share) - 1]
    assert ordered.exact_quantiles(df.repartition(5), df.columns, share) == expected


def test_newest_breaks_timestamp_ties_by_doc_id(spark):
    timestamps = [START_TIME + timedelta(seconds=45 * (i % 7)) for i in range(70)]
    rows = stored(transaction(processed_at=timestamp) for timestamp in timestamps)
    actual = records(
        recency.newest(create_local_df(spark, rows, SCORED_TRANSACTION_SCHEMA), 25),
        "position",
    )
    expected = sorted(
        rows, key=lambda row: (START_TIME - row["processed_at"], row["doc_id"])
    )[:25]
    assert [row["doc_id"] for row in actual] == [row["doc_id"] for row in expected]


@pytest.mark.parametrize("frauds", [0, 2, 3, 700])
def test_stratified_split_matches_hash_order(spark, frauds):
    labels = [1] * frauds + [0] * 20_000 + [None, 2]
    rows = [{"id": i - 50, "isFraud": label} for i, label in enumerate(labels)]
    split_rows = records(
        splitting.with_split(create_local_df(spark, rows, LABELLED_ID_SCHEMA), "id")
    )
    assert len(split_rows) == len(rows) - 2
    for label in (0, 1):
        ids = [row["id"] for row in rows if row["isFraud"] == label]
        ids.sort(key=lambda row_id: hashlib.md5(f"{row_id}:42".encode()).hexdigest())
        holdout_ids = {
            row["id"]
            for row in split_rows
            if (row["isFraud"], row["split"]) == (label, "test")
        }
        assert holdout_ids == set(ids[: round(len(ids) / 5)])


def test_folds_are_balanced_within_each_label(spark):
    rows = [{"id": row_id, "isFraud": int(row_id < 10)} for row_id in range(9_011)]
    fold_rows = records(
        splitting.with_folds(create_local_df(spark, rows, LABELLED_ID_SCHEMA), "id", 3)
    )
    fold_sizes = Counter((row["isFraud"], row["fold"]) for row in fold_rows)
    assert sorted(fold_sizes.values()) == [3, 3, 4, 3000, 3000, 3001]


def test_auc_matches_pairwise_computation(spark, configure):
    rng = random.Random(3)
    rows = [
        {
            "group": "mixed",
            "isFraud": int(rng.random() < 0.3),
            "fraud_probability": score,
        }
        for score in [0.25] * 200
        + [None] * 5
        + [round(rng.random(), 2) for _ in range(400)]
    ]
    flipped_rows = [
        row | {"group": None, "isFraud": 1 - row["isFraud"]} for row in rows
    ]
    single_class_rows = [row | {"group": "one class", "isFraud": 0} for row in rows]
    schema = {"group": "string", "isFraud": "int", "fraud_probability": "double"}
    df = create_local_df(spark, rows + flipped_rows + single_class_rows, schema)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    actual = {
        row["group"]: row["auc_roc"] for row in records(ranking.quality(df, ["group"]))
    }
    ungrouped_metrics = records(ranking.quality(df.filter("group = 'mixed'")))
    expected = brute_force.pairwise_auc(rows)
    assert actual == pytest.approx(
        {"mixed": expected, None: 1 - expected, "one class": None}
    )
    assert ungrouped_metrics[0]["auc_roc"] == pytest.approx(expected)


def test_numeric_distances_over_many_blocks_and_tasks(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 12)
    rng = random.Random(4)
    reference = [0.0] * 300 + [round(rng.gauss(10, 30), 1) for _ in range(600)]
    samples = {
        distances.REFERENCE_PERIOD: reference,
        0: [-0.0] * 50 + [rng.gauss(20, 10) for _ in range(400)],
        1: [1e9],
        2: reference,
        3: [],
    }
    rows = [
        {"period": period, "x": x}
        for period, values in samples.items()
        for x in [*values, None]
    ]
    df = create_local_df(spark, rows, {"period": "int", "x": "double"}).repartition(3)
    counts_df = distances.value_counts(df, ["x"], [])
    result_df = distances.numeric_distances(counts_df, distances.profile(counts_df))
    actual = {row["period"]: (row["ks"], row["distance"]) for row in records(result_df)}
    assert actual.pop(2) == (0, 0)
    assert actual == {
        period: pytest.approx(
            brute_force.ks_and_wasserstein(reference, samples[period])
        )
        for period in (0, 1)
    }


def test_categorical_distances_with_partially_overlapping_categories(spark):
    reference = list("aaaabbbccd")
    current = list("aabeeeeee")

    def count_categories(categories):
        rows = [{"period": 0, "x": category} for category in [*categories, None]]
        df = create_local_df(spark, rows, {"period": "int", "x": "string"})
        return distances.category_counts(df, ["x"])

    (row,) = records(
        distances.categorical_distances(
            count_categories(reference), count_categories(current)
        )
    )
    assert row["distance"] == pytest.approx(
        brute_force.jensen_shannon(reference, current)
    )
    assert row["chi_square"] == pytest.approx(
        brute_force.chi_square(reference, current)
    )
    assert row["degrees"] == 4


@pytest.mark.parametrize("links_per_chunk", [1, 100, 10_000])
def test_account_rings_for_chain_star_and_self_loop(
    spark, configure, monkeypatch, links_per_chunk
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", links_per_chunk)
    monkeypatch.setattr(graph, "CHUNK_BATCHES", 1)
    chain = [
        f"chain {number}" for number in random.Random(5).sample(range(100, 600), 500)
    ]
    spokes = [f"é{number}" for number in range(300)]
    edges = [
        *itertools.pairwise(chain),
        *((spoke, "hub") for spoke in spokes * 2),
        ("", ""),
    ]
    rows = [{"nameOrig": sender, "nameDest": recipient} for sender, recipient in edges]
    actual = records(
        forensics.find_account_rings(
            create_local_df(spark, rows, dict.fromkeys(rows[0], "string"))
        )
    )
    assert {row.pop("account"): tuple(row.values()) for row in actual} == {
        **dict.fromkeys(chain, ("chain 100", 500, 499)),
        **dict.fromkeys(["hub", *spokes], ("hub", 301, 600)),
        "": ("", 1, 1),
    }


def _build_transfer_graph():
    rng = random.Random(6)
    accounts = ["hub"] * 10 + [f"C{number}" for number in range(20)]
    transfers = [
        (*rng.choices(accounts, k=2), rng.randrange(-60, 60)) for _ in range(200)
    ]
    transfers += [
        ("C0", "C1", -50),
        ("C1", "C0", -50),
        ("C0", "in time", -26),
        ("C0", "too late", -75),
    ]
    return transfers


def _build_long_transfer_chain():
    """Build a 500-hop transfer chain with a hub, a cycle, a shortcut and an unreachable cycle."""
    transfers = [
        (f"C{number}", f"C{number + 1}", number // 10 - 50) for number in range(500)
    ]
    transfers += [("C100", f"spoke {number}", -40) for number in range(300)]
    transfers += [(f"spoke {number}", "sink", -39) for number in range(300)]
    return [
        *transfers,
        ("C208", "C202", -30),
        ("C300", "C305", -20),
        ("x", "y", 0),
        ("y", "x", 0),
    ]


@pytest.mark.parametrize(
    "moves",
    [_build_transfer_graph(), _build_long_transfer_chain()],
    ids=["tangle", "long"],
)
def test_reachability_respects_time_window_and_terminates_on_cycles(
    spark, monkeypatch, moves
):
    monkeypatch.setattr(graph, "LEVELS_PER_MERGE", 3)
    expected, frontier, hops = {}, {("C0", -50)}, 1
    while frontier:
        expected |= dict.fromkeys(frontier, hops)
        hops += 1
        frontier = {
            (recipient, step)
            for (sender, recipient, step), (account, arrival_step) in itertools.product(
                moves, frontier
            )
            if sender == account and 0 <= step - arrival_step <= 24
        } - expected.keys()
    reachable_df = graph.find_reachable_accounts(
        create_local_df(spark, [{"account": "C0", "step": -50}], TRANSFER_SCHEMA),
        create_local_df(
            spark,
            [dict(zip(TRANSFER_SCHEMA, transfer, strict=True)) for transfer in moves],
            TRANSFER_SCHEMA,
        ),
        max_wait=24,
    )
    assert max(expected.values()) > 4
    assert sorted(map(tuple, reachable_df.collect())) == sorted(
        (*node, depth) for node, depth in expected.items()
    )


def test_match_first_outflows_with_many_duplicate_join_keys(spark):
    rng = random.Random(7)
    flows = [
        {
            "doc_id": n,
            "account": rng.choice("aab"),
            "amount": 5.0,
            "step": rng.randrange(-80, 80),
        }
        for n in range(400)
    ]
    inflows = flows[:200]
    outflows = flows[200:]
    expected = {}
    for inflow in inflows:
        matches = [
            (outflow["step"] - inflow["step"], outflow["doc_id"])
            for outflow in outflows
            if outflow["account"] == inflow["account"]
            and 0 <= outflow["step"] - inflow["step"] <= 24
        ]
        if matches:
            expected[inflow["doc_id"]] = (*min(matches), len(matches))
    flow_dfs = create_local_df(spark, inflows, FLOW_SCHEMA), create_local_df(
        spark, outflows, FLOW_SCHEMA
    )
    pairs = records(graph.match_first_outflows(*flow_dfs, max_wait=24))
    actual = {
        row["doc_id"]: (row["wait"], row["match_id"], row["matches"]) for row in pairs
    }
    assert actual == expected


def test_skew_join_distributes_hot_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 20)
    skewed_df = spark.range(0, 30_000, 1, 20).selectExpr("if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS found")
    joined_df = HotKeys(skewed_df, ["key"]).join(skewed_df, lookup_df, "left")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    rows_with_partition_id = records(
        joined_df.selectExpr("*", "spark_partition_id() AS task")
    )
    assert max(Counter(row["task"] for row in rows_with_partition_id).values()) < 4000
