"""The sales ledger: deduplicated, masked purchases from the raw topic, and daily store totals.

Loads of messages and repairs may be replayed, overlap, be interrupted or arrive out of order. Each
load first appends its changes (*postings*) to a journal in a single write: new messages, and
messages with a newer repair. The quarantine, ledger and daily tables are then updated
incrementally from the journal, with one write per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions import money
from tillflow.functions.times import utc_day, utc_month
from tillflow.operators.validation import payload_digest, validate_messages
from tillflow.scale.groups import get_latest_per_key
from tillflow.scale.joins import lookup_join
from tillflow.scale.partitions import use_all_cores
from tillflow.schemas import MASKED_PURCHASE, MESSAGE_ID, MESSAGE_ID_SCHEMA, TABLES
from tillflow.session import resolve_output_dir, run_concurrently, checkpoint_to_parquet
from tillflow.sinks.tables import KeyedTable, Table, collect_partition_days
from tillflow.sources.tables import read_messages, read_table

_MESSAGE_ID_COLUMNS = list(MESSAGE_ID)
_REPAIR_ORDER = ["repaired_at", "repair_id"]
_STORE_DAY_KEYS = ["store_id", "purchase_day"]
_COUNT_COLUMNS = ["purchase_count", "repaired_count", "copy_count", "customer_count"]

_PURCHASE_TYPE = f"struct<msg_key string, {MASKED_PURCHASE.schema}>"
_SUPPLIED_ENTRY_TYPE = f"struct<entry binary, purchase {_PURCHASE_TYPE}>"
# ``rejected`` holds the raw message if its original payload was rejected. ``supplied`` is the
# message's current ledger entry, and ``withdrawn`` is the retracted entry from an earlier repair.
_POSTING_SCHEMA = (
    f"{MESSAGE_ID_SCHEMA}, arrived_at timestamp, is_first boolean, "
    "rejected struct<msg_key binary, msg_value binary>, reasons array<string>, "
    f"repaired_at timestamp, repair_id bigint, supplied {_SUPPLIED_ENTRY_TYPE}, withdrawn {_SUPPLIED_ENTRY_TYPE}"
)
_ENTRY_SCHEMA = f"entry binary, purchase_month date, purchase {_PURCHASE_TYPE}, messages bigint, originals bigint"
_DAY_SCHEMA = (
    f"store_id string, purchase_day date, {', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}, "
    "sold_amount double, refunded_amount double"
)


class SalesLedger:
    """Ledger tables under one root. The repairs, journal and quarantine hold unmasked payloads."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        quarantine_schema = (
            f"{TABLES['txn_messages']}, reasons array<string>, repair_id bigint"
        )
        self.spark = spark
        self.repairs = KeyedTable(
            spark, f"{root}/repairs", TABLES["message_repairs"], _MESSAGE_ID_COLUMNS
        )
        self.journal = Table(
            spark, f"{root}/journal", _POSTING_SCHEMA, keeps_loads=True
        )
        self.quarantine = KeyedTable(
            spark, f"{root}/quarantine", quarantine_schema, _MESSAGE_ID_COLUMNS
        )
        self.entries = KeyedTable(
            spark, f"{root}/entries", _ENTRY_SCHEMA, ["entry"], day="purchase_month"
        )
        self.days = KeyedTable(
            spark, f"{root}/store_days", _DAY_SCHEMA, _STORE_DAY_KEYS
        )

    def load(self, messages: DataFrame, repairs: DataFrame) -> None:
        """Ingest messages and repairs, update all tables, and reconcile their counts."""
        combined_repairs = self.repairs.matching(repairs).unionByName(repairs)
        self.repairs.upsert(
            get_latest_per_key(combined_repairs, _MESSAGE_ID_COLUMNS, _REPAIR_ORDER)
        )
        self.journal.append(self._postings(messages, repairs))
        run_concurrently(
            self.spark,
            [
                lambda: self.quarantine.catch_up(
                    self.journal, self._quarantine_changes
                ),
                lambda: self.entries.catch_up(self.journal, self._entry_changes),
            ],
        )
        self.days.catch_up(self.journal, self._restated_days)
        self.journal.fold()
        self.check()

    def check(self) -> None:
        """Raise unless every loaded message is counted as an entry, a duplicate or quarantined."""
        loaded = self.journal.read().where("is_first").count()
        accepted = (
            self.days.read()
            .agg(F.sum(F.col("purchase_count") + F.col("copy_count")))
            .first()[0]
        )
        rejected = self.quarantine.read().count()
        if loaded != (accepted or 0) + rejected:
            raise RuntimeError(
                f"{loaded} messages, but {accepted} accepted and {rejected} rejected"
            )

    def _postings(self, messages: DataFrame, repairs: DataFrame) -> DataFrame:
        """Build postings for new messages and for rejected ones that now have a newer repair."""
        existing = self.journal.within_span(messages, "arrived_at").where("is_first")
        new_messages = use_all_cores(messages).join(
            existing, _MESSAGE_ID_COLUMNS, "left_anti"
        )
        raw_message = F.struct(F.col("raw_key").alias("msg_key"), "msg_value")
        validated = _validate_with_entries(new_messages).select(
            *_MESSAGE_ID_COLUMNS,
            "arrived_at",
            F.lit(True).alias("is_first"),
            F.when(F.col("blocks_all"), raw_message).alias("rejected"),
            "reasons",
            "supplied",
        )
        new_postings = checkpoint_to_parquet(
            get_latest_per_key(validated, _MESSAGE_ID_COLUMNS, ["arrived_at"])
        )

        is_rejected = F.isnotnull("rejected")
        repair_targets = (
            self.journal.read()
            .where(is_rejected)
            .join(repairs, _MESSAGE_ID_COLUMNS, "left_semi")
        )
        previous_postings = get_latest_per_key(
            repair_targets, _MESSAGE_ID_COLUMNS, _REPAIR_ORDER
        ).select(
            *_MESSAGE_ID_COLUMNS,
            "arrived_at",
            F.lit(False).alias("is_first"),
            "rejected",
            F.struct(*_REPAIR_ORDER).alias("tried"),
            F.col("supplied").alias("withdrawn"),
        )
        pending = (
            new_postings.where(is_rejected)
            .withColumnRenamed("reasons", "first_reasons")
            .unionByName(previous_postings, allowMissingColumns=True)
            .join(self.repairs.read(), _MESSAGE_ID_COLUMNS, "left")
            .where(~F.struct(*_REPAIR_ORDER).eqNullSafe(F.col("tried")))
            .withColumn("msg_key", F.col("rejected.msg_key"))
        )
        reasons = F.when(F.isnull("repair_id"), F.col("first_reasons")).otherwise(
            F.col("reasons")
        )
        revalidated = _validate_with_entries(pending).withColumn("reasons", reasons)
        return new_postings.where(~is_rejected).unionByName(
            revalidated.select(*self.journal.schema.names), allowMissingColumns=True
        )

    def _quarantine_changes(self, postings: DataFrame) -> DataFrame:
        latest = get_latest_per_key(
            postings.where(F.isnotnull("rejected")), _MESSAGE_ID_COLUMNS, _REPAIR_ORDER
        )
        return latest.select(
            "*", "rejected.*", F.isnotnull("supplied").alias("deleted")
        )

    def _entry_changes(self, postings: DataFrame) -> DataFrame:
        """Count each entry's source ``messages`` and the ``originals`` that needed no repair."""
        signed_entries = [
            F.struct(F.col(name).alias("supply"), F.lit(sign).alias("messages"))
            for name, sign in [("supplied", 1), ("withdrawn", -1)]
        ]
        aggregations = [
            F.first("purchase").alias("purchase"),
            *[F.sum(name).alias(name) for name in ("messages", "originals")],
        ]
        deltas = (
            postings.select("repair_id", F.inline(F.array(*signed_entries)))
            .where(F.isnotnull("supply"))
            .select(
                "supply.*",
                "messages",
                F.isnull("repair_id").cast("int").alias("originals"),
            )
            .groupBy(
                "entry", utc_month("purchase.purchase_date").alias("purchase_month")
            )
            .agg(*aggregations)
        )
        entries = self.entries.combined(deltas, aggregations)
        return entries.withColumn("deleted", F.col("messages") == 0)

    def _restated_days(self, postings: DataFrame) -> DataFrame:
        """Recompute totals for the affected store days, reading only their month partitions."""
        store_day = F.struct(
            F.col("purchase.store_id").alias("store_id"),
            utc_day("purchase.purchase_date").alias("purchase_day"),
        ).alias("store_day")
        purchases = F.array_compact(F.array("supplied.purchase", "withdrawn.purchase"))
        affected_days = checkpoint_to_parquet(
            postings.select(F.explode(purchases).alias("purchase"))
            .select(store_day)
            .distinct()
        )
        months = affected_days.select(
            F.trunc("store_day.purchase_day", "month").alias("month")
        )
        entries = self.entries.read(
            days=collect_partition_days(months, "month")
        ).select(store_day, "entry", "messages", "originals", "purchase.*")
        daily_totals = (
            lookup_join(entries, affected_days, ["store_day"], ["entry"])
            .groupBy("store_day")
            .agg(
                F.count("*").alias("purchase_count"),
                F.count_if(F.col("originals") == 0).alias("repaired_count"),
                F.sum(F.col("messages") - 1).alias("copy_count"),
                F.count_distinct("customer_id").alias("customer_count"),
                *money.sales_and_refund_totals(money.line_amount()),
            )
        )
        return affected_days.join(daily_totals, "store_day", "left").select(
            "*", "store_day.*", F.isnull("purchase_count").alias("deleted")
        )


def _validate_with_entries(messages: DataFrame) -> DataFrame:
    """Validate messages or repairs, and add each accepted row's ledger entry as ``supplied``."""
    purchase = F.struct("msg_key", *MASKED_PURCHASE.columns).alias("purchase")
    return validate_messages(
        messages.withColumn("entry", payload_digest()), outputs=[]
    ).withColumn("supplied", F.when(~F.col("blocks_all"), F.struct("entry", purchase)))


def sales_ledger_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load messages and their repairs into the ledger, and update each store's daily totals.

    A payload that is malformed or has no card is replaced by its message's latest repair. Accepted
    messages are deduplicated by decoded key and payload bytes. Returns one row per store and UTC
    purchase day, with counts of entries, repair-only entries, duplicates and customers, and the
    totals of the finite amounts sold and refunded.
    """
    ledger = SalesLedger(spark, f"{resolve_output_dir(spark, output_dir)}/sales_ledger")
    ledger.load(
        read_messages(spark, data_dir), read_table(spark, data_dir, "message_repairs")
    )
    return ledger.days.read()
