"""DuckDB reference query for the standard searches."""

from riskloom.plans.shared_sql import STORE


def _time_range_predicate(start: str, end: str) -> str:
    return f"processed_at >= '{start}:00+00' AND processed_at < '{end}:00+00'"


_SEARCHES = {
    "day": _time_range_predicate("2025-05-14 00:00", "2025-05-15 00:00"),
    "hours": _time_range_predicate("2025-05-10 23:00", "2025-05-11 09:30"),
    "risk": "risk_level = 'HIGH'",
    "flag": "type IN ('PAYMENT', 'CASH_OUT') AND fraud_flag",
    "amount": "amount BETWEEN 200000 AND 210000",
    "sender": "nameOrig = 'C70004218'",
    "combined": f"""nameOrig = 'C70004218' AND {_time_range_predicate("2025-05-01 00:00", "2025-05-15 22:00")}
        AND risk_level = 'LOW' AND NOT fraud_flag AND type = 'TRANSFER' AND amount >= 10000""",
}
_SEARCH_MATCH_EXPRS = ", ".join(
    f"if({condition}, '{name}', NULL)" for name, condition in _SEARCHES.items()
)

STORE_LOOKUP = f"""
    SELECT search_name,
        row_number() OVER (PARTITION BY search_name ORDER BY processed_at DESC, doc_id) AS position,
        doc_id, processed_at, type, nameOrig, nameDest, amount, fraud_probability, fraud_flag,
        risk_level
    FROM (SELECT *, unnest([{_SEARCH_MATCH_EXPRS}]) AS search_name FROM {STORE})
    WHERE search_name IS NOT NULL"""
