"""Ad-response records from landed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabtext.functions.parse import field, parse_int, split_fields

ADS_HEADER = "User ID,Gender,Age,EstimatedSalary,Purchased"


def ad_response_fields(lines: DataFrame, positions: tuple[int, int] = (0, 4)) -> DataFrame:
    """Pick two fields by position from every line, headers included, as text."""
    f = split_fields("line", ",")
    return lines.select(
        "file_name",
        "line_no",
        field(f, positions[0]).alias("user_id"),
        field(f, positions[1]).alias("purchased"),
    )


def ad_responses_typed(lines: DataFrame) -> DataFrame:
    """Typed responses from every line that is not the header and has 5 fields."""
    rows = lines.where(F.col("line") != ADS_HEADER).withColumn("_f", split_fields("line", ",")).where(F.size("_f") == 5)
    def g(i):
        return field(F.col("_f"), i)

    return rows.select(
        "file_name",
        "line_no",
        parse_int(g(0), "bigint").alias("user_id"),
        g(1).alias("gender"),
        parse_int(g(2)).alias("age"),
        parse_int(g(3)).alias("estimated_salary"),
        parse_int(g(4)).alias("purchased"),
    )
