"""Text forms of numbers for exported reports."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _shortest(values: pd.Series) -> pd.Series:
    def one(v):
        if v is None or (isinstance(v, float) and np.isnan(v)):
            return None
        return np.format_float_positional(float(v), unique=True, trim="0")

    return values.map(one)


@F.pandas_udf(T.StringType())
def shortest_decimal_text(values: pd.Series) -> pd.Series:
    """The shortest positional decimal that reads back as the same double,
    always with a decimal point (``0.0``, ``4.95``, ``0.000032``)."""
    return _shortest(values)


def report_value_text(metric: Column | str, value: Column | str) -> Column:
    """Report values as text: counts as plain integers, flags as True/False,
    everything else as the shortest decimal."""
    m = F.col(metric) if isinstance(metric, str) else metric
    v = F.col(value) if isinstance(value, str) else value
    return (
        F.when(m == "record_count", v.cast("bigint").cast("string"))
        .when(m == "is_drift", F.when(v != 0, F.lit("True")).otherwise(F.lit("False")))
        .otherwise(shortest_decimal_text(v))
    )


# Worker code travels by value, so executors need not install this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
