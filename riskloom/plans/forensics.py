"""Account investigation reports: risk profiles, counterparties and tracing of flagged funds."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.clock import utc_day
from riskloom.functions.decisions import IS_FLAGGED, IS_RULE_HIT, is_finite_above
from riskloom.functions.features import IS_TRANSFER_OR_CASH_OUT, nullify_non_finite
from riskloom.functions.sql import (
    finite_or_null,
    aliased_columns,
    inline_structs,
    struct,
    total,
)
from riskloom.operators import graph
from riskloom.operators.skew import with_group_aggregates
from riskloom.sources.tables import read_table, materialize

# Funds that leave an account within this many hourly steps count as forwarded.
MAX_CASHOUT_DELAY_STEPS = 24
TOP_RECIPIENTS = 10
# HyperLogLog with 2 ** 14 buckets has a 0.8% standard error, so 5% is six standard errors.
SKETCH_BITS = 14


def build_account_profiles(scored_df: DataFrame) -> DataFrame:
    """Aggregate sent and received transactions into one row per account.

    Rows are pre-aggregated by sender and recipient. Counting those pairs gives the number of
    distinct recipients without collecting a high-volume account's counterparties in one task.
    """
    pairs_df = (
        nullify_non_finite(scored_df)
        .groupBy("nameOrig", "nameDest")
        .agg(
            *aliased_columns(
                payments="count(*)",
                amount="sum(amount)",
                flagged=f"count_if({IS_FLAGGED})",
                probability="max(fraud_probability)",
                seen="max(processed_at)",
            )
        )
    )
    roles_expr = inline_structs(
        struct(account="nameOrig", sends="true"),
        struct(account="nameDest", sends="false"),
    )
    return (
        pairs_df.selectExpr("*", roles_expr)
        .filter("account IS NOT NULL")
        .groupBy("account")
        .agg(
            *aliased_columns(
                sent=total("payments", "sends"),
                received=total("payments", "NOT sends"),
                sent_amount=total("amount", "sends"),
                received_amount=total("amount", "NOT sends"),
                flagged_sent=total("flagged", "sends"),
                flagged_received=total("flagged", "NOT sends"),
                recipients="count_if(sends AND nameDest IS NOT NULL)",
                max_probability="max(probability)",
                last_seen="max(seen)",
            )
        )
    )


def account_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk profile of every account in the store, as both sender and recipient."""
    return build_account_profiles(read_table(spark, data_dir, "scored_transactions"))


def top_flagged_recipients(
    spark: SparkSession, data_dir: str, per_day: int = TOP_RECIPIENTS
) -> DataFrame:
    """Return each day's top recipients by flagged transaction count (likely money mules).

    Spark applies the limit within each task before shuffling the candidates by day.
    """
    order_by = "flagged DESC, senders DESC, nameDest"
    return (
        read_table(spark, data_dir, "scored_transactions")
        .filter(f"{IS_FLAGGED} AND nameDest IS NOT NULL")
        .groupBy(*aliased_columns(processed_day=utc_day("processed_at")), "nameDest")
        .agg(
            *aliased_columns(
                flagged="count(*)",
                senders="count(DISTINCT nameOrig)",
                flagged_amount=total(finite_or_null("amount")),
            )
        )
        .selectExpr(
            "processed_day",
            f"row_number() OVER (PARTITION BY processed_day ORDER BY {order_by}) AS position",
            "nameDest",
            "flagged",
            "senders",
            "flagged_amount",
        )
        .filter(f"position <= {per_day}")
    )


def transfer_cashout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers whose recipient cashed out the same amount within a day."""
    scored_df = read_table(spark, data_dir, "scored_transactions")

    def select_flows(tx_type: str, account_col: str) -> DataFrame:
        condition = f"type = '{tx_type}' AND {account_col} IS NOT NULL AND {is_finite_above('amount', 0)}"
        return scored_df.filter(condition).selectExpr(
            "doc_id", f"{account_col} AS account", "amount", "step"
        )

    pairs_df = graph.match_first_outflows(
        select_flows("TRANSFER", "nameDest"),
        select_flows("CASH_OUT", "nameOrig"),
        MAX_CASHOUT_DELAY_STEPS,
    )
    return pairs_df.selectExpr(
        "doc_id AS transfer_doc_id",
        "match_id AS cashout_doc_id",
        "account",
        "amount",
        "wait AS steps_between",
        "matches",
    )


def find_account_rings(transfers_df: DataFrame) -> DataFrame:
    """Return each account with the ID, size and transfer count of its connected component."""
    grouped_pairs = transfers_df.groupBy(
        *aliased_columns(
            a="least(nameOrig, nameDest)", b="greatest(nameOrig, nameDest)"
        )
    )
    edges_df = materialize(
        grouped_pairs.agg(*aliased_columns(transfers="count(*)")), "links"
    )
    transfer_counts_df = edges_df.groupBy(*aliased_columns(account="a")).agg(
        *aliased_columns(transfers="sum(transfers)")
    )
    members_df = graph.connected_components(edges_df).join(
        transfer_counts_df, "account", "left"
    )
    return with_group_aggregates(
        materialize(members_df, "members"),
        ["component"],
        salt_by="account",
        sums={"ring_accounts": "1", "ring_transfers": "transfers"},
        minima={"ring_id": "account"},
    ).select("account", "ring_id", "ring_accounts", "ring_transfers")


def flagged_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts connected directly or transitively by flagged transfers."""
    scored_df = read_table(spark, data_dir, "scored_transactions")
    has_both_accounts = "nameOrig IS NOT NULL AND nameDest IS NOT NULL"
    return find_account_rings(
        scored_df.filter(f"type = 'TRANSFER' AND {IS_FLAGGED} AND {has_both_accounts}")
    )


def flagged_funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts reachable by funds from a rule hit, with minimum hops and earliest step."""
    scored_df = read_table(spark, data_dir, "scored_transactions")
    edges_df = scored_df.filter(
        f"{IS_TRANSFER_OR_CASH_OUT} AND nameDest IS NOT NULL"
    ).withColumnsRenamed({"nameOrig": "sender", "nameDest": "account"})
    reachable_df = graph.find_reachable_accounts(
        edges_df.filter(IS_RULE_HIT),
        edges_df.filter("sender IS NOT NULL"),
        MAX_CASHOUT_DELAY_STEPS,
    )
    return reachable_df.groupBy("account").agg(
        *aliased_columns(hops="min(hops)", first_step="min(step)")
    )


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct senders and recipients per day and over a trailing seven-day window.

    The store is scanned once to build daily sketches, which are unioned for the weekly estimates.
    """
    role_cols = {"senders": "nameOrig", "recipients": "nameDest"}
    # Hash the names first because the sketch ignores empty strings.
    sketch_exprs = {
        role: f"hll_sketch_agg(if({name} IS NULL, NULL, xxhash64({name})), {SKETCH_BITS})"
        for role, name in role_cols.items()
    }
    daily_sketches_df = (
        read_table(spark, data_dir, "scored_transactions")
        .groupBy(*aliased_columns(day=utc_day("processed_at")))
        .agg(*aliased_columns(transactions="count(*)", **sketch_exprs))
    )
    daily_exprs = {
        role: f"hll_sketch_estimate(hll_union_agg(if(days_on = 0, {role}, NULL)))"
        for role in role_cols
    }
    weekly_exprs = {
        f"{role}_7d": f"hll_sketch_estimate(hll_union_agg({role}))"
        for role in role_cols
    }
    return (
        daily_sketches_df.selectExpr("*", "explode(sequence(0, 6)) AS days_on")
        .groupBy(*aliased_columns(processed_day="date_add(day, days_on)"))
        .agg(
            *aliased_columns(
                transactions=total("transactions", "days_on = 0"),
                **daily_exprs,
                **weekly_exprs,
            )
        )
        .filter("transactions > 0")
    )
