"""Vehicle records from landed CSV files.

Two kinds of file land in the same table: fuel-economy files under ``mpg/``
and specification files under ``specs/``. Both are split on bare commas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabtext.functions.parse import field, is_decimal_text, parse_int, split_fields
from tabtext.sources.landed import in_folder

SPECS_HEADER = "MAKE,FUELTYPE,ASPIRE,DOORS,BODY,DRIVE,CYLINDERS,HP,RPM,MPG-CITY,MPG-HWY,PRICE"
MPG_COLUMNS = ["mpg", "cylinders", "displacement", "horsepower", "weight", "acceleration", "model_year"]
# Number words used for door and cylinder counts, with their values.
NUMBER_WORDS = {
    "two": 2, "three": 3, "four": 4, "five": 5, "six": 6, "seven": 7,
    "eight": 8, "nine": 9, "ten": 10, "eleven": 11, "twelve": 12,
}


def _number_word(c):
    mapping = F.create_map(*[x for k, v in NUMBER_WORDS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, c).cast("int")


def car_specs_typed(lines: DataFrame) -> DataFrame:
    """Specification lines as typed rows; header, empty and malformed lines left out."""
    f = split_fields("line", ",")
    rows = (
        in_folder(lines, "specs")
        .where((F.col("line") != "") & (F.col("line") != SPECS_HEADER))
        .withColumn("_f", f)
        .where(F.size("_f") == 12)
    )
    def g(i):
        return field(F.col("_f"), i)

    return rows.select(
        "file_name",
        "line_no",
        g(0).alias("make"),
        g(1).alias("fuel_type"),
        g(2).alias("aspiration"),
        _number_word(g(3)).alias("doors"),
        g(4).alias("body"),
        g(5).alias("drive"),
        _number_word(g(6)).alias("cylinders"),
        parse_int(g(7)).alias("hp"),
        parse_int(g(8)).alias("rpm"),
        parse_int(g(9)).alias("mpg_city"),
        parse_int(g(10)).alias("mpg_hwy"),
        parse_int(g(11)).alias("price"),
    )


def car_power_records(lines: DataFrame) -> DataFrame:
    """(make, body, hp) from specification lines: header lines dropped by the
    word FUELTYPE, lines without an integer field 7 left out."""
    f = split_fields("line", ",")
    return (
        in_folder(lines, "specs")
        .where(~F.col("line").contains("FUELTYPE"))
        .withColumn("_f", f)
        .where(F.size("_f") >= 8)
        .select(
            field(F.col("_f"), 0).alias("make"),
            field(F.col("_f"), 4).alias("body"),
            parse_int(field(F.col("_f"), 7), "bigint").alias("hp"),
        )
        .where(F.col("hp").isNotNull())
    )


def _mpg_candidates(lines: DataFrame) -> DataFrame:
    f = split_fields("line", ",")
    numbers_ok = F.lit(True)
    for i in (0, 1, 2, 4, 5, 6):
        numbers_ok = numbers_ok & F.coalesce(is_decimal_text(field(F.col("_f"), i)), F.lit(False))
    hp = field(F.col("_f"), 3)
    numbers_ok = numbers_ok & F.coalesce((hp == "?") | is_decimal_text(hp), F.lit(False))
    return (
        in_folder(lines, "mpg")
        .where((F.col("line") != "") & ~F.col("line").contains("CYLINDERS"))
        .withColumn("_f", f)
        .withColumn("_n", F.size("_f"))
        .withColumn("_ok", (F.col("_n") == 8) & numbers_ok)
    )


def mpg_records(lines: DataFrame, horsepower_fill: float = 80.0) -> DataFrame:
    """Fuel-economy records; '?' horsepower becomes ``horsepower_fill``."""
    rows = _mpg_candidates(lines).where("_ok")
    def g(i):
        return field(F.col("_f"), i)

    hp = F.when(g(3) == "?", F.lit(float(horsepower_fill))).otherwise(g(3).try_cast("double"))
    cols = [g(i).try_cast("double").alias(n) for i, n in enumerate(MPG_COLUMNS)]
    cols[3] = hp.alias("horsepower")
    return rows.select("file_name", "line_no", *cols, g(7).alias("name"))


def mpg_quarantine(lines: DataFrame) -> DataFrame:
    """Fuel-economy lines that are not headers, empty or valid records."""
    return (
        _mpg_candidates(lines)
        .where(~F.col("_ok"))
        .select(
            "file_name",
            "line_no",
            "line",
            F.when(F.col("_n") != 8, "field_count").otherwise("bad_number").alias("reason"),
        )
    )
