"""Python models: a function of the run's time range that returns or yields DataFrames.

A Python model is for logic that is clearer in Python than in SQL. It receives the
interval variables of the run (see ``tidemark.functions.timevars.time_vars``) and the
session, and may return one DataFrame or yield several (for example one per input
partition); the frames are unioned by column name. Work inside should stay in Spark:
build DataFrames, and use ``applyInPandas`` / ``mapInPandas`` only for logic the
built-in functions cannot express.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.timevars import time_vars


def run_python_model(
    spark: SparkSession,
    fn: Callable[..., DataFrame | Iterable[DataFrame]],
    start,
    end,
    execution_time=None,
    **kwargs,
) -> DataFrame:
    """Call ``fn(spark, start=..., end=..., execution_time=..., **kwargs)`` and union its frames.

    ``fn`` may also accept any of the named time variables (``start_ds``, ``end_millis``,
    ...) as keyword arguments; only those it declares are passed.
    """
    variables = time_vars(start, end, execution_time)
    params = inspect.signature(fn).parameters
    call = {"start": start, "end": end, "execution_time": execution_time or variables["execution_dt"], **kwargs}
    call.update({k: v for k, v in variables.items() if k in params})
    call = {k: v for k, v in call.items() if k in params or any(p.kind == p.VAR_KEYWORD for p in params.values())}
    result = fn(spark, **call)
    frames = [result] if isinstance(result, DataFrame) else list(result)
    if not frames:
        raise ValueError("a Python model must return or yield at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b), frames)
