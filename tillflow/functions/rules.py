"""Business rules for attributing reward points and routing purchases to outputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.money import is_above
from tillflow.functions.text import equals_ignoring_case, coalesce_null_string

# Routing criteria: the exclusive unit price threshold for the purchases topic, the departments
# with a dedicated topic, and the employee whose transactions go to the security table.
PRICE_THRESHOLD = 5.00
BRANCHES = ("coffee", "electronics")
WATCHED_EMPLOYEE = "50"


def has_card() -> Column:
    """Check that the card number is not null. Empty or malformed values still pass."""
    return F.isnotnull("card_number")


def has_date() -> Column:
    """Check that the purchase date is not null. Dates from an incorrect POS clock still pass."""
    return F.isnotnull("purchase_date")


def passes_price_threshold() -> Column:
    """Check that the unit price exceeds the threshold, regardless of quantity."""
    return is_above(F.col("price"), PRICE_THRESHOLD)


def is_watched_employee() -> Column:
    """Check for the watched employee ID. IDs are strings, so "050" and " 50" do not match."""
    return F.col("employee_id") == WATCHED_EMPLOYEE


def in_department(name: str) -> Column:
    """Match the department case-insensitively, without trimming or fuzzy matching."""
    return equals_ignoring_case(F.col("department"), name)


def branch() -> Column:
    """Return the first branch that matches the purchase's department, or null."""
    return F.coalesce(*[F.when(in_department(name), name) for name in BRANCHES])


def route() -> Column:
    """Return the matching branch, defaulting to "other"."""
    return F.coalesce(branch(), F.lit("other"))


def reward_id() -> Column:
    """Build the reward account key from the name as "last,first". The customer ID is not used."""
    return F.concat_ws(
        ",", coalesce_null_string("last_name"), coalesce_null_string("first_name")
    )
