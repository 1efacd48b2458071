"""Tests for exact monetary arithmetic in integer cents."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import col

from ledgerframe.functions.money import rounded_ratio, sum_money
from ledgerframe.sources.database import create_literal_table
from tests.exact_loans import round_to_cents


def test_rounded_ratio_is_exact_below_and_above_bigint_limit(spark):
    rng = random.Random(1)
    cases = [
        (5, 1, 2, 1),
        (-5, 1, 2, 1),
        (1, 1, 3, 1),
        (0, 7, 9, 9),
        (10**16 - 1, 10**9 - 1, 10**8, 1),
    ]
    for _ in range(500):
        amount = rng.choice([-1, 1]) * rng.randrange(10 ** rng.randint(1, 16))
        divisor = 10**8 * rng.choice([1, 12, 2**31 - 1])
        cases.append((amount, rng.randrange(10**9), divisor, rng.randint(1, 9999)))
    df = create_literal_table(spark, cases, "a bigint, b bigint, c bigint, d int")

    ratio = rounded_ratio([col("a"), col("b")], [col("c"), col("d")])

    for a, b, c, d, result in df.withColumn("result", ratio).collect():
        assert result == round_to_cents(Fraction(a * b, c * d * 100)) * 100


def test_sum_money_handles_totals_beyond_bigint_and_negative_amounts(spark):
    cents = [9 * 10**18, 9 * 10**18 + 1, -123_456_789_012, -1, None]
    df = create_literal_table(spark, [(value,) for value in cents], "cents bigint")

    total = df.agg(sum_money(col("cents"))).first()[0]

    assert total == Decimal(sum(filter(None, cents))).scaleb(-2)
