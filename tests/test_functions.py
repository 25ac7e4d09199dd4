"""Value-level tests for the column expressions. All card numbers are synthetic."""

import datetime as dt
import math
import random
import struct

from pyspark.sql import functions as F

from tests import plain
from tests.comparison import assert_rows
from tests.samples import CARD, MASKED_CARD
from tillflow.functions import cards, money, text, times, wire


def assert_maps(spark, function, data_type, cases):
    """Assert that ``function`` maps each input in ``cases`` to its expected output."""
    df = spark.createDataFrame([(value,) for value, _ in cases], f"value {data_type}")
    assert_rows(df.select("value", function(F.col("value"))), cases)


def test_mask_keeps_only_the_fourth_group(spark):
    fully_masked = [
        "",
        "----",
        "7-8-9-",
        "0000111122223333",
        "0000 1111 2222 3333",
        "1–2–3–4",
    ]
    visible_groups = {
        "7---6": "6",
        "7-8-9--6": "",
        "a-b-c-d-e": "d",
        "-1-2-3": "3",
        "1-2-3- \n--": " \n",
    }
    cases = [(CARD, MASKED_CARD), (MASKED_CARD, MASKED_CARD), (None, None)]
    cases += [(card, "xxxx") for card in fully_masked]
    cases += [
        (card, f"xxxx-xxxx-xxxx-{group}") for card, group in visible_groups.items()
    ]
    assert_maps(spark, cards.masked_card, "string", cases)


def test_card_identity_extracts_digits_and_requires_at_least_thirteen(spark):
    cases = [
        ("0000/1111 2222x3", "0000111122223"),
        ("0000-1111-2222", None),
        ("５" * 16, None),
    ]
    assert_maps(spark, cards.card_identity, "string", [*cases, (None, None)])


def test_card_like_runs_are_detected_anywhere_in_string(spark):
    cases = [
        *[
            ("0" * 12, 0),
            ("0" * 13, 1),
            ("0" * 26, 1),
            ("0000  1111 2222 3333", 0),
            (None, 0),
        ],
        *[(f"{CARD} {CARD}", 1), (f"{CARD}, {CARD}", 2), ("x" * 50_000 + CARD, 1)],
        ("1-" * 50_000, 1),
    ]
    assert_maps(spark, cards.card_like_runs, "string", cases)


def test_points_are_truncated_toward_zero_and_clamped(spark):
    cases = [(3.99, 3), (-3.9, -3), (-0.0, 0), (math.nan, 0)]
    cases += [(1e12, 2**31 - 1), (math.inf, 2**31 - 1), (-math.inf, -(2**31))]
    assert_maps(spark, money.points, "double", cases)


def test_is_above_returns_false_for_nan(spark):
    cases = [(5.0, False), (5.01, True), (math.inf, True), (math.nan, False)]
    assert_maps(spark, lambda price: money.is_above(price, 5.0), "double", cases)


def test_case_folding_is_per_character(spark):
    equal = ["coffees", "COFFEES", "Coffeeſ"]
    unequal = [" coffees", "coffees\n", "coﬀees", "coffée", ""]
    cases = [(word, word in equal) for word in equal + unequal] + [(None, None)]
    assert_maps(
        spark, lambda word: text.equals_ignoring_case(word, "coffees"), "string", cases
    )
    assert_maps(spark, lambda word: text.fold_case(word) == "coffees", "string", cases)
    folded = [("İıI", "iii"), ("ΟΔΟΣ", "οδοσ"), ("οδος", "οδοσ"), ("Straße", "straße")]
    assert_maps(spark, text.fold_case, "string", folded)


def test_double_text_uses_shortest_representation(spark):
    rng = random.Random(0)
    numbers = [
        rng.randrange(1, 10**6) / 100 * rng.choice([3, -7, 2**31 - 1])
        for _ in range(3000)
    ]
    numbers += [
        rng.uniform(1, 10) * 10.0 ** rng.randrange(-30, 30) for _ in range(3000)
    ]
    numbers += [2.0**n for n in range(-80, 80)] + [
        float(f"2e{n}") for n in range(-300, 300)
    ]
    cases = [(0.0, "0.0"), (-0.0, "-0.0"), (math.nan, "NaN"), (-math.inf, "-Infinity")]
    cases += [(5.0, "5.0"), (4e-4, "4.0E-4"), (1e7, "1.0E7"), (7.25e11, "7.25E11")]
    cases += [(number, plain.format_console_value(number)) for number in numbers]
    assert_maps(spark, text.double_text, "double", cases)


def test_time_bucketing_and_formatting_use_utc_and_round_down(spark):
    timestamp = dt.datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=dt.UTC)
    df = spark.createDataFrame([(timestamp,), (None,)], "at timestamp")
    assert_rows(
        df.select(
            times.period_number("at", times.MILLISECOND),
            times.utc_day("at"),
            times.utc_month("at"),
            times.format_utc(F.col("at"), times.CONSOLE_FORMAT),
        ),
        [
            (
                -1,
                timestamp.date(),
                dt.date(1969, 12, 1),
                "Wed Dec 31 23:59:59 UTC 1969",
            ),
            (None,) * 4,
        ],
    )


def test_time_keys_are_eight_big_endian_bytes(spark):
    keys = [
        (n, struct.pack(">q", n))
        for n in (0, 1, -1, 1_709_812_800_000, -(2**63), 2**63 - 1)
    ]
    assert_maps(spark, wire.long_to_bytes, "bigint", keys)
    assert_maps(
        spark, wire.bytes_to_long, "binary", [(raw, number) for number, raw in keys]
    )
