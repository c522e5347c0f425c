"""DuckDB subqueries from which the ``*_sql`` modules are built.

They restate the business rules plainly, with no thought of scale, and share no code with the jobs
that they are there to check.
"""

MONEY_FIELDS = (
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
)
TEXT_FIELDS = ("type", "nameOrig", "nameDest")
LABELS = ("isFraud", "isFlaggedFraud")
FIELD_LIST = (
    "step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig,"
    " nameDest, oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud"
)
FEATURE_LIST = (
    "amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest, balance_drained,"
    " dest_balance_unchanged, amount_to_balance_ratio, hour_of_day, is_transfer_or_cashout,"
    " type_encoded"
)
FIELDS = FIELD_LIST.split(", ")
FEATURES = FEATURE_LIST.split(", ")

FRAUD_RULE = """coalesce(type IN ('TRANSFER', 'CASH_OUT') AND newbalanceOrig = 0
    AND newbalanceDest = oldbalanceDest AND amount > 200000, false)"""
LATEST_VERSION = "(SELECT max(model_version) FROM model_registry)"
PREVIOUS_VERSION = f"""coalesce(
    (SELECT max(model_version) FROM model_registry WHERE model_version < {LATEST_VERSION}), {LATEST_VERSION})"""


def finite(number: str) -> str:
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def count(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def ratio(part: str, whole: str) -> str:
    return f"coalesce(({part}) / nullif({whole}, 0), 0)"


def confusion_counts_sql(predicted: str = "fraud_probability > 0.5") -> str:
    return f"""{count(f"isFraud = 1 AND ({predicted})")} AS tp,
        {count(f"isFraud = 0 AND ({predicted})")} AS fp,
        {count(f"isFraud = 1 AND NOT ({predicted})")} AS fn,
        {count(f"isFraud = 0 AND NOT ({predicted})")} AS tn"""


PRECISION_RECALL = (
    f"{ratio('tp', 'tp + fp')} AS precision, {ratio('tp', 'tp + fn')} AS recall"
)
PRECISION_RECALL_F1 = f"{PRECISION_RECALL}, {ratio('2 * tp', '2 * tp + fp + fn')} AS f1"


def auc(rows: str, group: str = "0") -> str:
    """The AUC per group ``grp``, from the frauds' mid-ranks."""
    return f"""(
        SELECT grp, (avg(mid_rank) FILTER (isFraud = 1) - ({count("isFraud = 1")} + 1) / 2)
            / nullif({count("isFraud = 0")}, 0) AS auc_roc
        FROM (
            SELECT {group} AS grp, isFraud,
                rank() OVER (PARTITION BY grp ORDER BY fraud_probability)
                + (count(*) OVER (PARTITION BY grp, fraud_probability) - 1) / 2 AS mid_rank
            FROM {rows} WHERE isFraud IN (0, 1) AND fraud_probability IS NOT NULL)
        GROUP BY grp)"""


def with_decisions_sql(rows: str) -> str:
    return f"""(
        SELECT *, coalesce(fraud_probability > 0.5, false) AS model_flag,
            {FRAUD_RULE} AS rule_engine_flag,
            CASE WHEN rule_engine_flag
                THEN 'Large logical transfer with zeroed origin and unchanged destination.'
                ELSE 'None' END AS rule_triggered,
            model_flag OR rule_engine_flag AS fraud_flag,
            CASE WHEN fraud_probability > 0.8 OR rule_engine_flag THEN 'HIGH'
                WHEN model_flag THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
        FROM {rows})"""


def with_derived_features_sql(rows: str) -> str:
    """The rows with the features that do not depend on a model."""
    return f"""(
        SELECT *, coalesce(newbalanceOrig = 0, false)::INT AS balance_drained,
            coalesce(newbalanceDest = oldbalanceDest, false)::INT AS dest_balance_unchanged,
            amount / nullif(oldbalanceOrg + 1, 0) AS amount_to_balance_ratio,
            ((step % 24 + 24) % 24)::INT AS hour_of_day,
            coalesce(type IN ('TRANSFER', 'CASH_OUT'), false)::INT AS is_transfer_or_cashout
        FROM {rows})"""


def with_model_features_sql(rows: str, version: str = LATEST_VERSION) -> str:
    """The rows with all features of the model ``version``, and that model's registry columns."""
    return f"""(
        SELECT *, coalesce([e.idx FOR e IN type_mapping IF e.code = type][1], -1) AS type_encoded
        FROM (SELECT *, {version} AS model_version FROM {with_derived_features_sql(rows)})
        JOIN model_registry USING (model_version))"""


def predicted(rows: str) -> str:
    """Walk every tree for :func:`featured` rows; adds ``leaves`` and ``fraud_probability``."""
    return f"""(
        WITH RECURSIVE inputs AS MATERIALIZED (
            SELECT *, row_number() OVER () AS row_no,
                [[{FEATURE_LIST}][list_position({FEATURES}, f)] FOR f IN feature_cols] AS x
            FROM {rows}),
        tree_nodes AS MATERIALIZED (
            SELECT tree_id, tree_no, generate_subscripts(nodes, 1) - 1 AS node,
                unnest(nodes, recursive := true)
            FROM model_trees),
        walk AS (
            SELECT row_no, x, tree_id, 0 AS node
            FROM inputs JOIN model_trees USING (model_version) WHERE list_count(x) = 11
            UNION ALL
            SELECT row_no, x, tree_id, if(x[feature_idx + 1] < threshold, left_node, right_node)
            FROM walk JOIN tree_nodes USING (tree_id, node) WHERE leaf_value IS NULL),
        reached AS (
            SELECT row_no, list(leaf_value ORDER BY tree_no) AS leaves
            FROM walk JOIN tree_nodes USING (tree_id, node)
            WHERE leaf_value IS NOT NULL GROUP BY row_no)
        SELECT *, 1 / (1 + exp(-base_margin - list_sum(leaves))) AS fraud_probability
        FROM inputs LEFT JOIN reached USING (row_no))"""


def scored(rows: str, version: str = LATEST_VERSION) -> str:
    return predicted(with_model_features_sql(rows, version))


def score_by_variant_sql(rows: str) -> str:
    challenged = (
        f"md5(nameOrig || ':ab') < '33333333' AND {PREVIOUS_VERSION} < {LATEST_VERSION}"
    )
    routed = (
        f"(SELECT *, if({challenged}, 'challenger', 'champion') AS variant FROM {rows})"
    )
    return scored(
        routed, f"if(variant = 'champion', {LATEST_VERSION}, {PREVIOUS_VERSION})"
    )


def json_members(rows: str, text: str) -> str:
    """Adds ``is_object`` and, per field, its last occurrence as JSON in ``j_<field>``."""
    members = ", ".join(
        f"items[list_position(names, '{name}')] AS j_{name}" for name in FIELDS
    )
    return f"""(
        SELECT *, {members} FROM (
            SELECT *, document IS NOT NULL AS is_object, list_reverse(json_keys(document)) AS names,
                list_reverse(json_extract(document, '$.*')) AS items
            FROM (SELECT *, if(try(json_type({text})) = 'OBJECT', {text}, NULL) AS document
                  FROM {rows})))"""


def json_value(name: str, kind: str) -> str:
    """A member of :func:`json_members` as INT, DOUBLE or VARCHAR, if JSON gave it that type."""
    integers = "'BIGINT', 'UBIGINT'"
    accepted = {
        "INT": integers,
        "DOUBLE": f"{integers}, 'DOUBLE'",
        "VARCHAR": "'VARCHAR'",
    }[kind]
    return f"if(json_type(j_{name}) IN ({accepted}), TRY_CAST(j_{name} ->> '$' AS {kind}), NULL)"


def json_field(name: str) -> str:
    return json_value(
        name,
        (
            "DOUBLE"
            if name in MONEY_FIELDS
            else "VARCHAR" if name in TEXT_FIELDS else "INT"
        ),
    )


def json_fields(names: list[str]) -> str:
    values = {
        n: finite(json_field(n)) if n in MONEY_FIELDS else json_field(n) for n in names
    }
    return ", ".join(f"{value} AS {name}" for name, value in values.items())


def decimal_number(text: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return finite(
        f"if(regexp_full_match({text}, '{pattern}'), TRY_CAST({text} AS DOUBLE), NULL)"
    )


def csv_field(name: str) -> str:
    """A field of ``LEDGER_RECORDS``: text as it is, a number only if it is readable."""
    text = f"cells[{FIELDS.index(name) + 1}]"
    if name in TEXT_FIELDS:
        return text
    if name in MONEY_FIELDS:
        return decimal_number(text)
    return f"if(regexp_full_match({text}, ' *[+-]?[0-9]+ *'), TRY_CAST({text} AS INT), NULL)"


def _replayed_field(name: str) -> str:
    empty = f"coalesce(cells[{FIELDS.index(name) + 1}], '') = ''"
    return f"if({empty}, 0, {csv_field(name)})" if name in LABELS else csv_field(name)


_FINITE_MONEY = ", ".join(f"{finite(name)} AS {name}" for name in MONEY_FIELDS)
HISTORY = f"(SELECT * REPLACE ({_FINITE_MONEY}) FROM tx_history)"
SPLIT_HISTORY = f"""(
    SELECT *, if(row_number() OVER (PARTITION BY isFraud ORDER BY md5(tx_id || ':42'), tx_id)
        <= round(count(*) OVER (PARTITION BY isFraud) / 5), 'test', 'train') AS split
    FROM {HISTORY} WHERE isFraud IN (0, 1))"""
STORE = with_decisions_sql(f"""(
    SELECT * REPLACE ({_FINITE_MONEY}, {finite("fraud_probability")} AS fraud_probability,
            {utc("processed_at")} AS processed_at),
        {utc("processed_at")}::DATE AS processed_day,
        (max(epoch_us(processed_at)) OVER () - epoch_us(processed_at)) // 604800000000 AS weeks_ago
    FROM scored_transactions)""")

TOPIC = f"""(
    SELECT * REPLACE ({utc("sent_at")} AS sent_at, {utc("arrived_at")} AS arrived_at)
    FROM tx_messages)"""
MESSAGES = f"(SELECT *, {json_fields(FIELDS)} FROM {json_members(TOPIC, 'try(decode(payload))')})"
VALID_MESSAGES = f"""(
    SELECT partition_no, msg_offset, sent_at, arrived_at, {FIELD_LIST}
    FROM {MESSAGES} WHERE step IS NOT NULL)"""

LEDGER_RECORDS = f"""(
    SELECT *, [if(regexp_full_match(c, '"([^"]|"")*"'), replace(c[2:-2], '""', '"'), c)
        FOR c IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM ledger_lines WHERE line_text NOT IN ('', '{",".join(FIELDS)}'))"""
CHECKED_LEDGER = f"""(
    SELECT *, CASE WHEN len(cells) < 9 THEN 'too_few_fields'
        {" ".join(f"WHEN {n} IS NULL THEN 'bad_{n}'" for n in FIELDS if n not in TEXT_FIELDS)}
        END AS reason
    FROM (SELECT *, {", ".join(f"{_replayed_field(name)} AS {name}" for name in FIELDS)}
          FROM {LEDGER_RECORDS}))"""
REPLAYED_LEDGER = (
    f"(SELECT line_id, {FIELD_LIST} FROM {CHECKED_LEDGER} WHERE reason IS NULL)"
)
