"""Column expressions to mask, normalize and hash card numbers, and detect them in free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# MASK_PREFIX replaces the first three groups; FULL_MASK replaces cards with fewer than four.
MASK_PREFIX = "xxxx-xxxx-xxxx-"
FULL_MASK = "xxxx"

MIN_CARD_DIGITS = 13
# The possessive quantifier matches digit sequences of any length without recursion.
_CARD_NUMBER_PATTERN = f"[0-9](?:[ -]?+[0-9]){{{MIN_CARD_DIGITS - 1},}}+"


def masked_card(card: Column | str) -> Column:
    """Mask all but the fourth hyphen-separated group, ignoring trailing hyphens.

    The fourth group is kept as is, so a full card number in that position stays unmasked.
    """
    groups = F.split(F.rtrim(card, F.lit("-")), "-", 5)
    masked = F.concat(F.lit(MASK_PREFIX), F.get(groups, 3))
    return F.when(F.isnotnull(card), F.coalesce(masked, F.lit(FULL_MASK)))


def card_identity(card: Column | str) -> Column:
    """Normalize a card number to digits only, or return null if it has too few digits."""
    # Strip hyphens with a literal replace first to minimize work for the slower regex.
    digits = F.regexp_replace(F.replace(card, F.lit("-")), "[^0-9]+", "")
    return F.when(F.length(digits) >= MIN_CARD_DIGITS, digits)


def card_digest(card: Column | str) -> Column:
    """Hash :func:`card_identity` with SHA-256 to keep plaintext digits out of intermediate data."""
    return F.unhex(F.sha2(card_identity(card), 256))


def card_like_runs(text: Column | str) -> Column:
    """Count digit sequences long enough for a card, allowing one space or hyphen between digits."""
    return F.when(
        F.octet_length(text) >= MIN_CARD_DIGITS,
        F.regexp_count(text, F.lit(_CARD_NUMBER_PATTERN)),
    ).otherwise(0)
