"""Sums, maps and filters over integer ranges, against known results."""

from __future__ import annotations

from tabtext.operators.series import even_values, exact_folds, map_powers, number_range, power_sums


def test_power_sums(spark):
    assert tuple(power_sums(number_range(spark, 1, 10), "id", (1, 2)).first()) == (45, 285)
    assert tuple(power_sums(number_range(spark, 1, 11), "id", (2, 3)).first()) == (385, 3025)
    assert tuple(power_sums(number_range(spark, 1, 1), "id", (1,)).first()) == (0,)


def test_squares_and_even_squares(spark):
    squares = map_powers(number_range(spark, 1, 11), "id", (2,))
    assert [r.id_pow2 for r in squares.orderBy("id").collect()] == [i * i for i in range(1, 11)]
    assert dict(squares.schema.fields[1].jsonValue())["type"] == "long"
    evens = even_values(squares.select("id_pow2"), "id_pow2")
    assert sorted(r.id_pow2 for r in evens.collect()) == [4, 16, 36, 64, 100]
    assert tuple(power_sums(number_range(spark, 1, 11), "id", (1, 2)).first()) == (55, 385)


def test_exact_folds(spark):
    def folds(numbers, kind="int"):
        return tuple(int(x) for x in exact_folds(spark.createDataFrame([(n,) for n in numbers], f"n {kind}"), "n").first())

    def plain(numbers):
        even = [n * n for n in numbers if n * n % 2 == 0]
        return sum(numbers), sum(n * n for n in numbers), sum(n**3 for n in numbers), len(even), sum(even)

    assert folds(range(1, 11)) == (55, 385, 3025, 5, 220)
    assert folds([]) == folds([None]) == (0, 0, 0, 0, 0)
    for numbers, kind in (([-3, -2, 0, 7, 7], "int"), ([2**31 - 1, -(2**31), -(2**31), 5], "int"), ([3 * 10**11, -(10**12), 1], "bigint")):
        assert folds([*numbers, None], kind) == plain(numbers)
