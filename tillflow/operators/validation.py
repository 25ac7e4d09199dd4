"""Message validation: rejection reasons, accepted purchases and dead letters."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions import rules
from tillflow.functions.text import decode_utf8
from tillflow.operators.decoding import (
    OK,
    decode_messages,
    fail_at_offset,
    with_strict_violations,
)
from tillflow.operators.outputs import OUTPUTS, mask_cards
from tillflow.schemas import MASKED_PURCHASE, MESSAGE_ID, TABLES

NULL_CARD = "null_credit_card"
QUARANTINE_SCHEMA = (
    f"{TABLES['txn_messages']}, reasons array<string>, blocks_all boolean"
)


def _partial_rejection_reasons(outputs: Collection[str]) -> Column:
    """List the missing-field reasons that exclude a purchase from some outputs, alphabetically."""
    emits_branches = F.lit(any(name in outputs for name in rules.BRANCHES))
    emits_purchases = F.lit("purchases" in outputs)
    emits_security = F.lit("security" in outputs)
    needs_date = (emits_purchases & rules.passes_price_threshold()) | (
        emits_security & rules.is_watched_employee()
    )
    return F.concat_ws(
        ",",
        F.when(emits_branches & F.isnull("department"), "null_department"),
        F.when(emits_security & F.isnull("employee_id"), "null_employee"),
        F.when(needs_date & ~rules.has_date(), "null_purchase_date"),
    )


def payload_digest() -> Column:
    """Return a SHA-256 digest of a raw message's decoded key and value bytes."""
    key = F.concat(F.lit(":"), decode_utf8(F.col("msg_key")))
    return F.unhex(F.sha2(F.concat_ws("", F.sha2("msg_value", 256), key), 256))


def validate_messages(
    messages: DataFrame, outputs: Collection[str] = tuple(OUTPUTS), strict: bool = False
) -> DataFrame:
    """Decode and mask raw messages, and add rejection reasons for the given outputs.

    ``reasons`` is null for a valid message. ``blocks_all`` marks messages excluded from every
    output: those that are null, malformed or missing a card and, if ``strict``, those with an
    English date, a nested value or an unknown field. Raw bytes are kept only for invalid messages.
    """
    decoded = decode_messages(messages)
    fatal_reasons = F.when(F.col("status") != OK, F.col("status"))
    if strict:
        decoded = with_strict_violations(decoded).drop("unknown_fields")
        fatal_reasons = fatal_reasons.when(
            F.size("objections") > 0, F.array_join("objections", ",")
        )
    fatal_reasons = fatal_reasons.when(~rules.has_card(), NULL_CARD)
    reasons = F.coalesce(
        fatal_reasons, F.nullif(_partial_rejection_reasons(outputs), F.lit(""))
    )
    validated = decoded.withColumns(
        {"reasons": F.split(reasons, ","), "blocks_all": fatal_reasons.isNotNull()}
    )
    raw_cols = {
        name: F.when(F.isnotnull("reasons"), F.col(name))
        for name in ("raw_key", "msg_value")
    }
    return mask_cards(validated.withColumns(raw_cols)).drop(
        "status", "date_form", "objections"
    )


def require_valid(validated: DataFrame) -> DataFrame:
    """Fail the run on an invalid message, reporting its reasons, partition and offset."""
    invalid_offset = F.when(F.isnotnull("reasons"), F.col("msg_offset"))
    return fail_at_offset(validated, invalid_offset, F.array_join("reasons", ", "))


def get_accepted_purchases(validated: DataFrame) -> DataFrame:
    """Return the accepted masked purchases with their message id, arrival time and key."""
    return validated.where(~F.col("blocks_all")).select(
        *MESSAGE_ID, "arrived_at", "msg_key", *MASKED_PURCHASE.columns
    )


def get_dead_letters(validated: DataFrame) -> DataFrame:
    """Return the invalid messages with their original bytes so that they can be replayed.

    The message values still contain unmasked card numbers.
    """
    return validated.where(F.isnotnull("reasons")).select(
        *MESSAGE_ID,
        "arrived_at",
        F.col("raw_key").alias("msg_key"),
        "msg_value",
        "reasons",
        "blocks_all",
    )
