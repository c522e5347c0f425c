"""Pure Python reference implementations of the jobs' logic, for small inputs."""

import csv
import json
import math
import re
import statistics
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import pairwise

from riskloom.functions.features import FEATURES
from riskloom.models.ensemble import Model
from riskloom.schemas import MONEY_FIELDS, TRANSACTION_SCHEMA

TYPES = {"int": int, "double": float, "string": str}


def is_finite(value: object) -> bool:
    return type(value) in (int, float) and math.isfinite(value)


def is_scorable(row: dict) -> bool:
    return all(is_finite(row[name]) for name in ("step", *MONEY_FIELDS)) and (
        row["oldbalanceOrg"] != -1
    )


def margin(model: Model, features: Sequence[float]) -> float:
    total = model.base_margin
    for tree in model.trees:
        node = tree[0]
        while node.leaf_value is None:
            value = features[FEATURES.index(model.feature_cols[node.feature_idx])]
            node = tree[node.left_node if value < node.threshold else node.right_node]
        total += node.leaf_value
    return total


def pairwise_auc(
    rows: Iterable[dict], score_col: str = "fraud_probability"
) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair."""
    scored = [row for row in rows if is_finite(row[score_col])]
    positives, negatives = (
        [row[score_col] for row in scored if row["isFraud"] == label]
        for label in (1, 0)
    )
    concordant = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return (
        concordant / len(positives) / len(negatives)
        if positives and negatives
        else None
    )


def ks_and_wasserstein(
    reference: Sequence[float], current: Sequence[float]
) -> tuple[float, float]:
    left, right = sorted(reference), sorted(current)
    values = sorted({*left, *right})
    cdf_diffs = [
        abs(bisect_right(left, x) / len(left) - bisect_right(right, x) / len(right))
        for x in values
    ]
    area = sum(
        diff * (high - low)
        for diff, (low, high) in zip(cdf_diffs, pairwise(values), strict=False)
    )
    return max(cdf_diffs), area / max(statistics.pstdev(left), 0.001)


def jensen_shannon(reference: Sequence, current: Sequence) -> float:
    reference_counts = Counter(reference)
    current_counts = Counter(current)
    divergence = 0.0
    for category in reference_counts | current_counts:
        p, q = reference_counts[category] / len(reference), current_counts[
            category
        ] / len(current)
        divergence += (
            sum(prob * math.log(2 * prob / (p + q)) for prob in (p, q) if prob) / 2
        )
    return math.sqrt(divergence)


def chi_square(reference: Sequence, current: Sequence) -> float:
    pooled_counts = Counter([*reference, *current])
    statistic = 0.0
    for sample in (reference, current):
        observed = Counter(sample)
        for category, count in pooled_counts.items():
            expected = count * len(sample) / pooled_counts.total()
            statistic += (observed[category] - expected) ** 2 / expected
    return statistic


def parse_json_transaction(payload: bytes | None) -> dict | None:
    """Parse a payload into typed fields, or return None if it is not a single JSON object."""
    try:
        parsed = json.loads((payload or b"").decode())
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    validators = {
        "int": lambda value: type(value) is int and -(2**31) <= value < 2**31,
        "double": is_finite,
        "string": lambda value: type(value) is str,
    }
    return {
        name: (
            TYPES[dtype](parsed[name]) if validators[dtype](parsed.get(name)) else None
        )
        for name, dtype in TRANSACTION_SCHEMA.items()
    }


def split_csv_line(line: str) -> list[str]:
    return next(csv.reader([line]))


def parse_csv_value(cell: str, dtype: str) -> str | float | None:
    if dtype == "string":
        return cell or None
    if dtype == "int":
        is_valid = (
            re.fullmatch(" *[+-]?[0-9]+ *", cell) and -(2**31) <= int(cell) < 2**31
        )
        return int(cell) if is_valid else None
    try:
        is_valid = re.fullmatch("[-+ .eE0-9]+", cell) and math.isfinite(float(cell))
    except ValueError:
        return None
    return float(cell) if is_valid else None
