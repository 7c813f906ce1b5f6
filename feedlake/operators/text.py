"""User-defined text transforms applied to a DataFrame column.

A user function is plain Python: ``str -> str`` for :func:`transform_text`, ``str -> str``
that may raise for :func:`transform_text_failsafe`, and ``str -> iterable of str`` for
:func:`flat_map_text`. Functions run on executors through Arrow-batched pandas UDFs;
the surrounding filtering, failure routing and fan-out are Spark operations.
A function can also be loaded by name from a ``.py`` file shipped to the executors
(:func:`function_from_file`).
"""

from __future__ import annotations

import importlib
import os
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TextFunction = Callable[[str], object]


def function_from_file(spark: SparkSession, path: str, name: str) -> TextFunction:
    """The function ``name`` defined in the Python file at ``path``, shipped to every executor."""
    spark.sparkContext.addPyFile(path)
    module = importlib.import_module(os.path.splitext(os.path.basename(path))[0])
    return getattr(module, name)


def _apply_strict(fn: TextFunction | None):
    def run(texts: pd.Series) -> pd.Series:
        if fn is None:
            return texts

        def one(t):
            if t is None:
                return None
            out = fn(t)
            if out is not None and not isinstance(out, str):
                raise TypeError(f"text function returned {type(out).__name__}, not text, for input {t[:200]!r}")
            return out

        return texts.map(one)

    return F.pandas_udf(run, T.StringType())


def transform_text(df: DataFrame, text: str, fn: TextFunction | None, out: str = "text") -> DataFrame:
    """Apply ``fn`` to column ``text``; rows where it returns NULL or ``''`` are dropped.

    Without a function the text passes unchanged, though empty texts are still dropped.
    A result that is not text fails the job.
    """
    applied = df.select("*", _apply_strict(fn)(F.col(text)).alias("_out"))
    kept = applied.where(F.col("_out").isNotNull() & (F.col("_out") != ""))
    return kept.drop(text).withColumnRenamed("_out", out)


_FAILSAFE = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("payload", T.StringType()),
    T.StructField("error_message", T.StringType()),
])


def _apply_failsafe(fn: TextFunction):
    def run(texts: pd.Series) -> pd.DataFrame:
        ok, payload, error = [], [], []
        for t in texts:
            if t is None:
                ok.append(None), payload.append(None), error.append(None)
                continue
            try:
                out = fn(t)
            except Exception as exc:  # the failure is the output, with its message
                ok.append(False), payload.append(t), error.append(f"{type(exc).__name__}: {exc}")
                continue
            if out is None or out == "":
                ok.append(None), payload.append(None), error.append(None)
            elif not isinstance(out, str):
                ok.append(False), payload.append(t)
                error.append(f"TypeError: text function returned {type(out).__name__}, not text")
            else:
                ok.append(True), payload.append(out), error.append(None)
        return pd.DataFrame({"ok": ok, "payload": payload, "error_message": error})

    return F.pandas_udf(run, _FAILSAFE)


def transform_text_failsafe(df: DataFrame, text: str, fn: TextFunction) -> DataFrame:
    """Apply ``fn`` to column ``text`` keeping failures: adds ``ok``, ``payload``, ``error_message``.

    An exception or a non-text result gives ``ok = false`` with the payload unchanged; a
    NULL or empty result drops the row from both outputs; otherwise ``ok = true`` and
    ``payload`` is the result. Split on ``ok`` for the two outputs.
    """
    applied = df.select("*", _apply_failsafe(fn)(F.col(text)).alias("_r"))
    return applied.where(F.col("_r.ok").isNotNull()).select(*df.columns, "_r.ok", "_r.payload", "_r.error_message")


def _apply_flat(fn: Callable[[str], Iterable[str]]):
    def run(texts: pd.Series) -> pd.Series:
        def one(t):
            if t is None:
                return []
            try:
                out = [str(x) for x in fn(t)]
            except Exception as exc:
                raise RuntimeError(f"text function failed on input {t[:200]!r}: {exc}") from exc
            return out

        return texts.map(one)

    return F.pandas_udf(run, T.ArrayType(T.StringType()))


def flat_map_text(df: DataFrame, text: str, fn: Callable[[str], Iterable[str]], out: str = "value") -> DataFrame:
    """Each line ``fn`` yields for column ``text`` becomes a row (in order, position kept in
    ``position``); a failure of ``fn`` fails the job with the input named."""
    if fn is None:
        raise ValueError("flat_map_text needs a function")
    lines = df.select("*", _apply_flat(fn)(F.col(text)).alias("_lines"))
    return lines.select(*df.columns, F.posexplode("_lines").alias("position", out))
