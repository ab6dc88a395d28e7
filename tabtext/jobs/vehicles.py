"""Vehicle jobs: specification CSV files and the fuel-economy regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtext.operators.relational import register_view
from tabtext.operators.stats import describe_columns, target_correlations
from tabtext.sources import vehicles as src
from tabtext.sources.tables import read_table

POWER_VIEW_QUERY = "SELECT * FROM autos WHERE hp > :threshold"

CAR_POWER_SQL = """
WITH f AS (
  SELECT string_split(line, ',') AS f FROM car_lines
  WHERE starts_with(file_name, 'specs/') AND NOT contains(line, 'FUELTYPE')
)
SELECT f[1] AS make, f[5] AS body, CAST(f[8] AS BIGINT) AS hp FROM f
WHERE len(f) >= 8 AND regexp_matches(f[8], '^[+-]?[0-9]+$') AND CAST(f[8] AS BIGINT) > 200
"""

_NUM = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$"
MPG_RECORDS_SQL = f"""
WITH f AS (
  SELECT file_name, line_no, string_split(line, ',') AS f FROM car_lines
  WHERE starts_with(file_name, 'mpg/') AND line <> '' AND NOT contains(line, 'CYLINDERS')
)
SELECT file_name, line_no, CAST(f[1] AS DOUBLE) AS mpg, CAST(f[2] AS DOUBLE) AS cylinders,
  CAST(f[3] AS DOUBLE) AS displacement,
  CASE WHEN f[4] = '?' THEN 80.0 ELSE CAST(f[4] AS DOUBLE) END AS horsepower,
  CAST(f[5] AS DOUBLE) AS weight, CAST(f[6] AS DOUBLE) AS acceleration, CAST(f[7] AS DOUBLE) AS model_year,
  f[8] AS name
FROM f
WHERE len(f) = 8 AND (f[4] = '?' OR regexp_matches(f[4], '{_NUM}'))
  AND regexp_matches(f[1], '{_NUM}') AND regexp_matches(f[2], '{_NUM}') AND regexp_matches(f[3], '{_NUM}')
  AND regexp_matches(f[5], '{_NUM}') AND regexp_matches(f[6], '{_NUM}') AND regexp_matches(f[7], '{_NUM}')
"""

MPG_BY_CYLINDERS_SQL = f"""
WITH r AS ({MPG_RECORDS_SQL})
SELECT cylinders, count(*) AS vehicles, avg(mpg) AS avg_mpg, avg(weight) AS avg_weight,
  avg(horsepower) AS avg_horsepower FROM r GROUP BY cylinders
"""

_INT = "^[+-]?[0-9]+$"
CAR_SPECS_TYPED_SQL = f"""
WITH f AS (
  SELECT file_name, line_no, string_split(line, ',') AS f FROM car_lines
  WHERE starts_with(file_name, 'specs/') AND line <> ''
    AND line <> 'MAKE,FUELTYPE,ASPIRE,DOORS,BODY,DRIVE,CYLINDERS,HP,RPM,MPG-CITY,MPG-HWY,PRICE'
), w AS (
  SELECT * FROM (VALUES ('two',2),('three',3),('four',4),('five',5),('six',6),('seven',7),('eight',8),
    ('nine',9),('ten',10),('eleven',11),('twelve',12)) t(word, n)
)
SELECT file_name, line_no, f[1] AS make, f[2] AS fuel_type, f[3] AS aspiration,
  (SELECT n FROM w WHERE word = f[4])::INT AS doors, f[5] AS body, f[6] AS drive,
  (SELECT n FROM w WHERE word = f[7])::INT AS cylinders,
  CASE WHEN regexp_matches(f[8], '{_INT}') THEN try_cast(f[8] AS INT) END AS hp,
  CASE WHEN regexp_matches(f[9], '{_INT}') THEN try_cast(f[9] AS INT) END AS rpm,
  CASE WHEN regexp_matches(f[10], '{_INT}') THEN try_cast(f[10] AS INT) END AS mpg_city,
  CASE WHEN regexp_matches(f[11], '{_INT}') THEN try_cast(f[11] AS INT) END AS mpg_hwy,
  CASE WHEN regexp_matches(f[12], '{_INT}') THEN try_cast(f[12] AS INT) END AS price
FROM f WHERE len(f) = 12
"""

CAR_PRICE_BY_MAKE_BODY_SQL = f"""
WITH r AS ({CAR_SPECS_TYPED_SQL})
SELECT make, body, count(*) AS vehicles, count(price) AS priced, avg(price) AS avg_price,
  min(price) AS min_price, max(price) AS max_price FROM r GROUP BY make, body
"""


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "car_lines")


def car_specs_typed(spark: SparkSession, base: str) -> DataFrame:
    """Typed specification rows; number words as integers."""
    return src.car_specs_typed(_lines(spark, base))


def car_price_by_make_body(spark: SparkSession, base: str) -> DataFrame:
    """Price profile per (make, body)."""
    return car_specs_typed(spark, base).groupBy("make", "body").agg(
        F.count("*").alias("vehicles"),
        F.count("price").alias("priced"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def car_power_sql(spark: SparkSession, base: str, threshold: int = 200) -> DataFrame:
    """Register parsed specification lines as view ``autos`` and select, by
    SQL, vehicles above ``threshold`` horsepower."""
    register_view(src.car_power_records(_lines(spark, base)), "autos", replace=True)
    return spark.sql(POWER_VIEW_QUERY, args={"threshold": threshold})


def mpg_records(spark: SparkSession, base: str, horsepower_fill: float = 80.0) -> DataFrame:
    """Typed fuel-economy records."""
    return src.mpg_records(_lines(spark, base), horsepower_fill)


def mpg_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Fuel-economy lines that fail parsing, with the reason."""
    return src.mpg_quarantine(_lines(spark, base))


def mpg_describe(spark: SparkSession, base: str) -> DataFrame:
    """count, mean, stddev, min, max of every numeric fuel-economy column."""
    return describe_columns(mpg_records(spark, base).drop("line_no"))


def mpg_target_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of every numeric column with mpg, found by type."""
    return target_correlations(mpg_records(spark, base).drop("line_no"), "mpg")


def mpg_by_cylinders(spark: SparkSession, base: str) -> DataFrame:
    """Averages of mpg, weight and horsepower per cylinder count."""
    return mpg_records(spark, base).groupBy("cylinders").agg(
        F.count("*").alias("vehicles"),
        F.avg("mpg").alias("avg_mpg"),
        F.avg("weight").alias("avg_weight"),
        F.avg("horsepower").alias("avg_horsepower"),
    )


def _regression(spark: SparkSession, base: str):
    from tabtext.plans.mpg_regression import fit_and_score

    return fit_and_score(mpg_records(spark, base))


def mpg_linear_fit(spark: SparkSession, base: str) -> DataFrame:
    """Intercept and coefficients of mpg on acceleration, displacement, weight."""
    from tabtext.plans.mpg_regression import FEATURES

    res = _regression(spark, base)
    terms = [("intercept", res.intercept)] + list(zip(FEATURES, res.coefficients))
    return spark.createDataFrame(terms, "term string, coefficient double")


def mpg_overfit_report(spark: SparkSession, base: str) -> DataFrame:
    """r2 and rmse of the fuel-economy model on train and test rows."""
    from tabtext.plans.mpg_regression import fit_quality

    return fit_quality(_regression(spark, base).scored)


def regress_mpg(spark: SparkSession, base: str) -> DataFrame:
    """End to end: parse, impute, profile, correlate, fit, R² on held-out rows."""
    from tabtext.plans.mpg_regression import fit_quality

    res = _regression(spark, base)
    # The profile and correlations are part of the workflow's report.
    res.profile.collect()
    res.correlations.collect()
    q = {r["split"]: r for r in fit_quality(res.scored).collect()}
    train, test = q.get("train"), q.get("test")
    row = (
        int(train["rows"]) if train else 0, int(test["rows"]) if test else 0, res.intercept, *res.coefficients,
        test["r2"] if test else None,
    )
    return spark.createDataFrame(
        [row],
        "n_train bigint, n_test bigint, intercept double, coef_acceleration double, coef_displacement double, "
        "coef_weight double, r2_test double",
    )

MPG_DESCRIBE_SQL = f"WITH r AS ({MPG_RECORDS_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM r"
    for c in src.MPG_COLUMNS
)

MPG_TARGET_CORRELATIONS_SQL = f"WITH r AS ({MPG_RECORDS_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, CASE WHEN count(*) >= 2 AND var_samp({c}) > 0 AND var_samp(mpg) > 0 THEN "
    + ("1.0" if c == "mpg" else f"covar_samp({c}, mpg) / sqrt(var_samp({c}) * var_samp(mpg))")
    + " END AS corr FROM r"
    for c in src.MPG_COLUMNS
)
