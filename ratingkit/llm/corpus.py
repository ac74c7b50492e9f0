"""What the text operators share: tables, white space, words and document keys."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from inspect import signature

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The ASCII white space that separates words: space, tab, line feed, VT, FF, CR.
SPACES = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
#: Rows that an Arrow function turns into Python objects at a time.
SLICE = 256


def read_corpus(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_key(id_col: str, text_col: str) -> Column:
    """Identity of a document: its id and a hash of its text.

    Ids may be null or repeat with other texts. Rows that repeat both id and
    text are one document and get one and the same treatment.
    """
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("hash"))


def sliced(function: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """An Arrow function that works through its batch in slices.

    Spark hands over thousands of texts at a time; as Python objects they would
    take several times their size.
    """
    @wraps(function)
    def in_slices(*columns: pa.Array) -> pa.Array:
        parts = [function(*[c.slice(at, SLICE) for c in columns]) for at in range(0, len(columns[0]), SLICE)]
        return pa.concat_arrays(parts) if parts else function(*columns)
    return in_slices


def any_column_names(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an operator on a table take extra columns of any name.

    The operator sees the columns under numbered names that none of its own can
    clash with; its ``*_col`` arguments are translated. Columns that it adds
    replace input columns of the same name.
    """
    @wraps(operator)
    def renamed(table: DataFrame, *args, **kwargs) -> DataFrame:
        safe = {c: f"given_{i}" for i, c in enumerate(table.columns)}
        call = signature(operator).bind(table.toDF(*safe.values()), *args, **kwargs)
        call.apply_defaults()
        call.arguments.update({k: safe[v] for k, v in call.arguments.items() if k.endswith("_col")})
        out, given = operator(*call.args, **call.kwargs), {v: k for k, v in safe.items()}
        added = [c for c in out.columns if c not in given]
        taken = {c.lower() for c in added}
        return out.select(*[F.col(c).alias(given[c]) for c in out.columns
                            if c in given and given[c].lower() not in taken], *added)
    return renamed


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]
