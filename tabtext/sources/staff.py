"""Employee records from landed JSON Lines files.

Values usually arrive as quoted strings (``"age": "41"``). Each field is read
as text, so a JSON number keeps its decimal text, and then converted with
strict rules. Lines that are not a single JSON object are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabtext.functions.parse import is_decimal_text, is_integer_text

STAFF_FIELDS = ["name", "gender", "deptid", "age", "salary"]
_SCHEMA = T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in STAFF_FIELDS]))
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_BLANK = r"^\p{IsWhite_Space}*$"
_TRIM = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def _parsed(lines: DataFrame) -> DataFrame:
    body = F.regexp_replace("line", _TRIM, "")
    # The parser ignores what follows a first value; inside an array that is an error or a second element.
    listed = F.from_json(F.concat(F.lit("["), "_body", F.lit("]")), _SCHEMA, _STRICT)
    return (
        lines.where(~F.col("line").rlike(_BLANK))
        .withColumn("_body", body)
        .withColumn("_list", listed)
        .withColumn("_obj", F.get("_list", F.lit(0)))
        .withColumn(
            "_valid",
            F.coalesce((F.size("_list") == 1) & F.col("_obj").isNotNull(), F.lit(False))
            & F.col("_body").startswith("{")
            & F.col("_body").endswith("}"),
        )
    )


def staff_records(lines: DataFrame) -> DataFrame:
    """One typed record per line that parses as a JSON object."""
    age = F.regexp_replace("_obj.age", _TRIM, "")
    salary = F.regexp_replace("_obj.salary", _TRIM, "")
    return _parsed(lines).where("_valid").select(
        "file_name",
        "line_no",
        F.col("_obj.name").alias("name"),
        F.col("_obj.gender").alias("gender"),
        F.col("_obj.deptid").alias("deptid"),
        F.when(is_integer_text(age), age.try_cast("bigint")).alias("age"),
        F.when(is_decimal_text(salary), salary.try_cast("double")).alias("salary"),
    )


def staff_quarantine(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not a JSON object, with reason 'invalid_json'."""
    return _parsed(lines).where(~F.col("_valid")).select(
        "file_name", "line_no", "line", F.lit("invalid_json").alias("reason")
    )
