"""Employee jobs over landed JSON Lines files and the department lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtext.operators.relational import join_lookup, normalised_key, register_view
from tabtext.sources import staff as src
from tabtext.sources.tables import read_table

STAFF_RECORDS_SQL = """
WITH l AS (
  SELECT file_name, line_no, line, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS body
  FROM staff_lines WHERE NOT regexp_matches(line, '^\\s*$')
), j AS (
  SELECT *, try_cast(body AS JSON) AS js FROM l
  WHERE json_valid(body) AND json_type(try_cast(body AS JSON)) = 'OBJECT'
)
SELECT file_name, line_no,
  json_extract_string(js, '$.name') AS name,
  json_extract_string(js, '$.gender') AS gender,
  json_extract_string(js, '$.deptid') AS deptid,
  CASE WHEN regexp_matches(trim(json_extract_string(js, '$.age')), '^[+-]?[0-9]+$')
       THEN try_cast(trim(json_extract_string(js, '$.age')) AS BIGINT) END AS age,
  CASE WHEN regexp_matches(trim(json_extract_string(js, '$.salary')), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
       THEN try_cast(trim(json_extract_string(js, '$.salary')) AS DOUBLE) END AS salary
FROM j
"""

STAFF_OVER_30_BY_DEPT_SQL = f"""
WITH r AS ({STAFF_RECORDS_SQL})
SELECT d.dept_id, d.dept_name, avg(r.salary) AS avg_salary, max(r.age) AS max_age
FROM r JOIN departments d ON r.deptid = d.dept_id
WHERE r.age > 30
GROUP BY d.dept_id, d.dept_name
"""

STAFF_COUNT_BY_GENDER_SQL = f"""
WITH r AS ({STAFF_RECORDS_SQL})
SELECT lower(trim(gender)) AS gender_key, count(*) AS count FROM r GROUP BY 1
"""

STAFF_DEPT_STATS_SQL = f"""
WITH r AS ({STAFF_RECORDS_SQL})
SELECT deptid, count(*) AS records, avg(salary) AS avg_salary, max(age) AS max_age FROM r GROUP BY deptid
"""

STAFF_AGE_40_SQL = f"WITH r AS ({STAFF_RECORDS_SQL}) SELECT * FROM r WHERE age = 40"

STAFF_JOIN_DEPARTMENTS_SQL = f"""
WITH r AS ({STAFF_RECORDS_SQL})
SELECT r.*, d.dept_id, d.dept_name FROM r JOIN departments d ON r.deptid = d.dept_id
"""

STAFF_HIGH_SALARY_SQL = f"WITH r AS ({STAFF_RECORDS_SQL}) SELECT * FROM r WHERE salary > 4000"

# The query run against the registered view.
HIGH_SALARY_VIEW_QUERY = "SELECT * FROM employees WHERE salary > :threshold"


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "staff_lines")


def staff_records(spark: SparkSession, base: str) -> DataFrame:
    """Typed employee records; quoted numbers converted."""
    return src.staff_records(_lines(spark, base))


def staff_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Employee lines that are not a JSON object."""
    return src.staff_quarantine(_lines(spark, base))


def staff_age_equals(spark: SparkSession, base: str, age: int = 40) -> DataFrame:
    """Employees of exactly ``age``, compared as numbers."""
    return staff_records(spark, base).where(F.col("age") == F.lit(age).cast("bigint"))


def staff_count_by_gender(spark: SparkSession, base: str) -> DataFrame:
    """Records per gender, ignoring case and surrounding blanks."""
    return staff_records(spark, base).groupBy(normalised_key("gender").alias("gender_key")).agg(F.count("*").alias("count"))


def staff_dept_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per department id: records, average salary, largest age."""
    return staff_records(spark, base).groupBy("deptid").agg(
        F.count("*").alias("records"), F.avg("salary").alias("avg_salary"), F.max("age").alias("max_age")
    )


def staff_join_departments(spark: SparkSession, base: str) -> DataFrame:
    """Records with their department name; unknown departments drop out."""
    deps = read_table(spark, base, "departments")
    return join_lookup(staff_records(spark, base), deps, "deptid", "dept_id")


def staff_over_30_by_dept(spark: SparkSession, base: str, min_age: int = 30) -> DataFrame:
    """Staff older than ``min_age`` per department: average salary and oldest age.

    Records are aggregated per department id before the join, so only one
    row per id meets the lookup; the inner join then drops unknown ids.
    """
    per_dept = (
        staff_records(spark, base)
        .where(F.col("age") > min_age)
        .groupBy("deptid")
        .agg(F.sum("salary").alias("_sum"), F.count("salary").alias("_n"), F.max("age").alias("max_age"))
    )
    deps = read_table(spark, base, "departments")
    return join_lookup(per_dept, deps, "deptid", "dept_id").select(
        "dept_id", "dept_name", F.try_divide(F.col("_sum"), F.col("_n")).alias("avg_salary"), "max_age"
    )


def staff_high_salary_sql(spark: SparkSession, base: str, threshold: int = 4000) -> DataFrame:
    """Register records as view ``employees`` and select high earners by SQL."""
    register_view(staff_records(spark, base), "employees", replace=True)
    return spark.sql(HIGH_SALARY_VIEW_QUERY, args={"threshold": threshold})
