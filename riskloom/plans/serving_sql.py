"""DuckDB reference queries for batch scoring and request serving."""

from riskloom.plans.shared_sql import (
    HISTORY,
    LABELS,
    MONEY_FIELDS,
    TEXT_FIELDS,
    decimal_number,
    json_fields,
    json_members,
    scored,
    score_by_variant_sql,
)

_NUMERIC_FIELD_EXPRS = ", ".join(
    f"""{decimal_number(f"(j_{name} ->> '$')")} AS {name}"""
    for name in ("step", *MONEY_FIELDS, *LABELS)
)
_VALID_REQUEST_CONDITION = " AND ".join(
    ["step = floor(step)"]
    + [f"{name} IS NOT NULL" for name in (*MONEY_FIELDS, *TEXT_FIELDS)]
    + [f"((j_{name} ->> '$') IS NULL OR {name} = floor({name}))" for name in LABELS]
)
_REQUESTS = f"""(
    SELECT request_id, {_NUMERIC_FIELD_EXPRS}, {json_fields(list(TEXT_FIELDS))},
        if({_VALID_REQUEST_CONDITION}, if(oldbalanceOrg = -1, 500, 200), 422) AS status
    FROM {json_members("predict_requests", "body")})"""

SCORE_HISTORY_BATCH = (
    f"SELECT tx_id, model_version, fraud_probability FROM {scored(HISTORY)}"
)

CHAMPION_CHALLENGER_SCORING = f"""
    SELECT tx_id, variant, model_version, fraud_probability FROM {score_by_variant_sql(HISTORY)}"""

SERVE_PREDICTION_REQUESTS = f"""
    SELECT request_id, status, if(status = 200, fraud_probability, NULL) AS fraud_probability,
        if(status = 200, 'latest', NULL) AS model_version,
        if(status = 200, 'champion', NULL) AS variant
    FROM {scored(_REQUESTS)}"""
