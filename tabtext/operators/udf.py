"""Callers' own Python functions applied per record, in Arrow batches.

``map_values`` and ``keep_where`` wrap a plain per-value function in a pandas
UDF, so values cross to Python in Arrow batches rather than one pickled row
at a time. ``flat_map_records`` runs a function returning zero or more
records per input record through ``mapInPandas``. A constant the function
needs is captured once with the UDF and shipped with the task.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

# Ship this module's code with the UDFs, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def map_values(fn: Callable, return_type: DataType | str, *cols: str | Column) -> Column:
    """Column of ``fn(*values)`` per row; NULL inputs are passed as None."""

    @F.pandas_udf(return_type)
    def _apply(*series: pd.Series) -> pd.Series:
        frame = pd.concat(series, axis=1)
        out = [fn(*(None if pd.isna(v) else v for v in row)) for row in frame.itertuples(index=False, name=None)]
        return pd.Series(out)

    return _apply(*[F.col(c) if isinstance(c, str) else c for c in cols])


def keep_where(df: DataFrame, predicate: Callable[..., bool], *cols: str) -> DataFrame:
    """Rows for which ``predicate(*values)`` is true."""
    return df.where(map_values(lambda *v: bool(predicate(*v)), "boolean", *cols))


def flat_map_records(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: StructType | str) -> DataFrame:
    """Records produced by ``fn(record)`` (a dict of the row), zero or more each."""

    names = (schema if isinstance(schema, StructType) else StructType.fromDDL(schema)).fieldNames()

    def _run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [out for rec in batch.to_dict("records") for out in fn(rec)]
            yield pd.DataFrame.from_records(rows, columns=names)

    return df.mapInPandas(_run, schema)
