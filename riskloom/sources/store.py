"""The investigators' store: scored transactions with their decisions, arranged for lookups."""

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.functions.clock import MICROSECOND, timestamp_literal, utc_date, utc_day
from riskloom.functions.decisions import MODEL_THRESHOLD, with_decisions
from riskloom.functions.sql import is_finite, with_columns
from riskloom.schemas import DECISION_SCHEMA, MESSAGE_KEY, SCORED_TRANSACTION_SCHEMA
from riskloom.sources.versioned import VersionedTable

# Where a row came from and what has happened to it; null where that does not apply.
PROVENANCE_SCHEMA = {
    "partition_no": "bigint",
    "msg_offset": "bigint",
    "model_version": "bigint",
    "previous_risk_level": "string",
}
STORE_COLUMNS = (
    *SCORED_TRANSACTION_SCHEMA,
    *DECISION_SCHEMA,
    *PROVENANCE_SCHEMA,
    "processed_day",
)

# The document id of a row that came from a topic: its partition above its offset.
MESSAGE_DOC_ID = """if(partition_no BETWEEN 0 AND 32766 AND shiftright(msg_offset, 48) = 0,
    shiftleft(partition_no + 1, 48) + msg_offset,
    raise_error(concat('no id fits offset ', msg_offset, ' of partition ', partition_no)))"""


def to_store_schema(decided: DataFrame) -> DataFrame:
    """Bring rows that carry their decisions into the store's columns."""
    present = set(decided.columns)
    absent = {
        name: f"cast(NULL AS {kind})"
        for name, kind in PROVENANCE_SCHEMA.items()
        if name not in present
    }
    if "doc_id" not in present:
        absent["doc_id"] = MESSAGE_DOC_ID
    rows = with_columns(decided, processed_day=utc_day("processed_at"), **absent)
    return rows.selectExpr(*STORE_COLUMNS)


class TransactionStore(VersionedTable):
    """One folder per day and risk level, with files sorted by type and amount.

    Day and level prune folders. Flag, type and amount prune row groups by their statistics, the
    flag because it follows the level. A Bloom filter does the same for the sender.
    """

    partition_by = ("processed_day", "risk_level")
    write_options = {
        "parquet.bloom.filter.enabled#nameOrig": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }

    def load(self, scored: DataFrame, threshold: float = MODEL_THRESHOLD) -> None:
        """Make these scored transactions the store's content; a rerun doubles nothing."""
        self.overwrite(to_store_schema(with_decisions(scored, threshold)))

    def add_new(self, decided: DataFrame, days: Collection[str] | None = None) -> None:
        """Append the messages whose partition and offset the store does not have yet.

        ``days`` narrows the search for them, if it is known where they would be.
        """
        rows = to_store_schema(decided)
        if self.exists():
            keys = list(MESSAGE_KEY)
            # The semi join lets a few new keys travel to the store, instead of the reverse.
            present = self.read(days).select(*keys).join(rows, keys, "left_semi")
            rows = rows.join(present, keys, "left_anti").selectExpr(*STORE_COLUMNS)
        self.append(rows)

    def since(self, first_day: str) -> DataFrame:
        """The rows from a day on. The folders of earlier days are not even listed."""
        rows = self.read({day for day in self.partitions() if day >= first_day})
        return rows.filter(f"processed_day >= DATE '{first_day}'")

    def lookup(
        self,
        *,
        days: tuple[date, date] | None = None,
        times: tuple[datetime, datetime] | None = None,
        risk_levels: Sequence[str] | None = None,
        flagged: bool | None = None,
        types: Sequence[str] | None = None,
        amounts: tuple[float, float] | None = None,
        sender: str | None = None,
    ) -> DataFrame:
        """The rows that meet all the given criteria. Only ``times`` excludes its upper end."""
        first, last = days or (date.min, date.max)
        if times is not None:
            start, end = times
            first, last = max(first, utc_date(start)), min(
                last, utc_date(end - MICROSECOND)
            )
        rows = self.read(
            {day for day in self.partitions() if str(first) <= day <= str(last)}
        )
        if days is not None or times is not None:
            rows = rows.filter(
                f"processed_day BETWEEN DATE '{first}' AND DATE '{last}'"
            )
        if times is not None:
            rows = rows.filter(
                f"processed_at >= {timestamp_literal(start)} AND processed_at < {timestamp_literal(end)}"
            )
        if risk_levels is not None:
            rows = rows.filter(col("risk_level").isin(*risk_levels))
        if flagged is not None:
            rows = rows.filter(col("fraud_flag") == flagged)
        if types is not None:
            rows = rows.filter(col("type").isin(*types))
        if amounts is not None:
            rows = rows.filter(col("amount").between(*amounts)).filter(
                is_finite("amount")
            )
        if sender is not None:
            rows = rows.filter(col("nameOrig") == sender)
        return rows

    def _arrange(self, rows: DataFrame) -> DataFrame:
        # Unlike a repartition, a rebalance splits a huge day over as many tasks as it needs.
        balanced = rows.hint("rebalance", *self.partition_by)
        return balanced.sortWithinPartitions(*self.partition_by, "type", "amount")
