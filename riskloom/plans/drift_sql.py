"""DuckDB reference queries for the exact drift checks."""

from riskloom.plans.shared_sql import (
    HISTORY,
    MONEY_FIELDS,
    STORE,
    count,
    with_derived_features_sql,
    finite,
)

_NUMERIC = (*MONEY_FIELDS, "amount_to_balance_ratio", "hour_of_day")
_CATEGORICAL = (
    "type",
    "balance_drained",
    "dest_balance_unchanged",
    "is_transfer_or_cashout",
)
_FEATURE_VALUE_STRUCTS = ", ".join(
    [
        f"{{feature: '{name}', method: 'wasserstein', x: {finite(f'{name}::DOUBLE')}, word: NULL}}"
        for name in _NUMERIC
    ]
    + [
        f"{{feature: '{name}', method: 'jensen_shannon', x: NULL, word: {name}::VARCHAR}}"
        for name in _CATEGORICAL
    ]
)
_FEATURES = [{"feature": name, "method": "wasserstein"} for name in _NUMERIC] + [
    {"feature": name, "method": "jensen_shannon"} for name in _CATEGORICAL
]


def _build_drift_report_sql(weeks_query: str) -> str:
    return f"""(
        WITH weeks AS ({weeks_query}),
        observed AS (
            SELECT weeks_ago, true AS known, unnest([{_FEATURE_VALUE_STRUCTS}], recursive := true)
            FROM {with_derived_features_sql(HISTORY)}, weeks
            UNION ALL
            SELECT weeks_ago, false, unnest([{_FEATURE_VALUE_STRUCTS}], recursive := true)
            FROM {with_derived_features_sql(STORE)} JOIN weeks USING (weeks_ago)),
        usable AS (FROM observed WHERE x IS NOT NULL OR word IS NOT NULL),
        sizes AS (
            SELECT weeks_ago, feature, method, {count("known")} AS reference_n,
                {count("NOT known")} AS current_n, stddev_pop(x) FILTER (known) AS spread
            FROM (SELECT *, unnest({_FEATURES}, recursive := true) FROM weeks)
            LEFT JOIN usable USING (weeks_ago, feature, method) GROUP BY ALL),
        shares AS (
            SELECT weeks_ago, feature, x, word, {count("known")} / any_value(reference_n) AS p,
                {count("NOT known")} / any_value(current_n) AS q
            FROM usable JOIN sizes USING (weeks_ago, feature)
            WHERE reference_n > 0 AND current_n > 0 GROUP BY ALL),
        gaps AS (
            SELECT *, abs(sum(p - q) OVER rising) AS gap, lead(x, 1, x) OVER rising - x AS width
            FROM shares WINDOW rising AS (PARTITION BY weeks_ago, feature ORDER BY x)),
        sums AS (
            SELECT weeks_ago, feature, sum(gap * width) AS area, max(gap) AS widest,
                sum(if(p > 0, p * ln(2 * p / (p + q)), 0) + if(q > 0, q * ln(2 * q / (p + q)), 0))
                    / 2 AS divergence
            FROM gaps GROUP BY ALL)
        SELECT weeks_ago, feature, method, reference_n, current_n,
            if(method = 'wasserstein', area / greatest(spread, 0.001), sqrt(abs(divergence)))
                AS distance,
            if(method = 'wasserstein', widest, NULL) AS ks,
            coalesce(distance >= 0.1, false) AS drifted
        FROM sizes LEFT JOIN sums USING (weeks_ago, feature))"""


FEATURE_DRIFT = f"SELECT * EXCLUDE (weeks_ago) FROM {_build_drift_report_sql('SELECT 0 AS weeks_ago')}"

DETECT_DATASET_DRIFT = f"""
    SELECT 11 AS features, {count("drifted")}::INT AS drifted_features,
        drifted_features / 11 AS drift_share, drift_share >= 0.5 AS dataset_drift,
        dataset_drift AS suggest_retraining
    FROM ({FEATURE_DRIFT})"""

WEEKLY_DRIFT_MONITOR = f"""
    SELECT weeks_ago::INT AS weeks_ago, feature, distance, drifted,
        {count("drifted")} OVER (PARTITION BY weeks_ago) >= 6 AS dataset_drift
    FROM {_build_drift_report_sql(f"SELECT DISTINCT weeks_ago FROM {STORE}")}"""
