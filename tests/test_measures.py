"""Exact sums of amounts of every size, against Python's decimals."""

from decimal import ROUND_HALF_UP, Decimal, localcontext

from rentflow.functions.measures import exact_sum

AMOUNTS = [0.1, 0.2, -0.3, 19.99, -1234.56, 1e-7, 5e-7, 1.0000005, -2.5000005, 999999999.999999, -1e9, 1e9 + 0.01, 1e20, 3e27]


def _total(values):
    with localcontext(prec=60):
        return sum(Decimal(repr(v)).quantize(Decimal("0.000001"), ROUND_HALF_UP) for v in values)


def test_sums_are_exact_for_plain_and_odd_amounts(spark):
    for values in (AMOUNTS[:5], AMOUNTS[5:], AMOUNTS, [999999999.99] * 20_000, [-0.01] * 3):
        df = spark.createDataFrame([(v,) for v in [None, *values]], "v double")
        assert df.agg(exact_sum("v")).first()[0] == _total(values)


def test_sums_without_amounts_or_with_one_too_large_are_null(spark):
    for values in ([], [None], [1.0, 1e28], [1.0, float("nan")]):
        assert spark.createDataFrame([(v,) for v in values], "v double").agg(exact_sum("v")).first()[0] is None
