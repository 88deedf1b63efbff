"""Operators that run a caller's Python functions, vectorised with Arrow batches.

Callers should pass a Column expression where they can (it stays in the JVM); these
operators are the path for logic that only exists as Python. Functions run on the
executors in Arrow batches, never row by row through the driver. Values arrive as Spark holds
them: integers stay integers where a batch also holds NULLs.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

# pandas types that hold a NULL beside whole numbers and booleans.
NULLABLE = {pa.int8(): pd.Int8Dtype(), pa.int16(): pd.Int16Dtype(), pa.int32(): pd.Int32Dtype(),
            pa.int64(): pd.Int64Dtype(), pa.bool_(): pd.BooleanDtype()}


def filter_by_function(df: DataFrame, predicate: Callable[[pd.DataFrame], pd.Series] | Column,
                       columns: Sequence[str] | None = None) -> DataFrame:
    """Rows for which the caller's predicate is true; a NULL (or NA) result drops the row.

    ``predicate`` is either a Column (evaluated in the JVM) or a Python function that
    receives a pandas DataFrame of ``columns`` for a batch of rows and returns a boolean
    Series, one value per row.
    """
    if isinstance(predicate, Column):
        return df.filter(predicate)
    cols = list(columns or df.columns)

    @F.arrow_udf(T.BooleanType())
    def keep(*arrays: pa.Array) -> pa.Array:
        batch = pa.table(list(arrays), names=cols).to_pandas(types_mapper=NULLABLE.get)
        result = pd.Series(predicate(batch), index=batch.index)
        return pa.array(result.astype("boolean"), pa.bool_())

    return df.filter(F.coalesce(keep(*[F.col(c) for c in cols]), F.lit(False)))


def map_by_function(df: DataFrame, column: str, fn: Callable, output: str,
                    return_type: T.DataType | str = "string", *, many: bool = False,
                    keep_input: bool = True) -> DataFrame:
    """Apply the caller's scalar function to each value of ``column``, keeping other columns.

    NULL stays NULL. With ``many`` the function returns a list per value and each element
    becomes its own row (a flat map).
    """
    if isinstance(return_type, str):
        return_type = T._parse_datatype_string(return_type)
    out_type = T.ArrayType(return_type) if many else return_type

    arrow_type = to_arrow_type(out_type)

    @F.arrow_udf(out_type)
    def apply(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else fn(v) for v in values.to_pylist()], arrow_type)

    mapped = apply(F.col(column))
    if many:
        mapped = F.explode(mapped)
    out = df.withColumn(output, mapped)
    if not keep_input and output != column:
        out = out.drop(column)
    return out


def _reduce_partition(fn: Callable, schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]],
                                                                   Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = (v for batch in batches for v in batch.column(0).to_pylist() if v is not None)
        for first in values:
            yield pa.RecordBatch.from_arrays(
                [pa.array([functools.reduce(fn, values, first)], schema.field(0).type)], schema.names)
    return run


def reduce_by_function(df: DataFrame, column: str, fn: Callable, alias: str | None = None) -> DataFrame:
    """Reduce the non-null values of ``column`` with the caller's binary function.

    ``fn`` must be associative and commutative. Each partition reduces to one partial
    value; the partials (one per partition, a bounded number) are shuffled to a single
    task and reduced again. The result is one row, NULL for an empty input.
    """
    dtype = df.schema[column].dataType
    schema = T.StructType([T.StructField(column, dtype, True)])
    step = _reduce_partition(fn, to_arrow_schema(schema))
    partials = df.select(column).mapInArrow(step, schema)
    final = partials.repartition(1).mapInArrow(step, schema)
    # A global aggregate gives exactly one row even when no partial exists.
    return final.agg(F.first(column).alias(alias or column))


def aggregate_by_key(df: DataFrame, key: str, value: str, zero: Callable[[], tuple] | tuple,
                     seq_op: Callable[[tuple, object], tuple], comb_op: Callable[[tuple, tuple], tuple],
                     state_schema: T.StructType | str, *, max_keys_in_memory: int = 100_000) -> DataFrame:
    """Fold each key's values with a zero, a step function and a merge function.

    Phase one folds each partition's rows into one state per key (``seq_op``), flushing
    partial states whenever more than ``max_keys_in_memory`` keys are held, so memory
    stays bounded. Phase two shuffles the partial states by key and merges them with
    ``comb_op``. A hot key reaches phase two as at most one partial per task and flush,
    never as its raw rows. ``zero`` must be neutral for ``comb_op`` and ``comb_op`` must
    be associative and commutative, so the result does not depend on partitioning.
    Rows with a NULL key form their own group.
    """
    if isinstance(state_schema, str):
        state_schema = T._parse_datatype_string(state_schema)
    key_field = df.schema[key]
    out_schema = T.StructType([T.StructField(key, key_field.dataType, True), *state_schema.fields])
    names = [f.name for f in state_schema.fields]
    make_zero = zero if callable(zero) else (lambda: tuple(zero))

    arrow_schema = to_arrow_schema(out_schema)

    def emit(states: dict) -> pa.Table:
        columns = [list(states), *([state[i] for state in states.values()]
                                   for i in range(len(names)))]
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, arrow_schema)],
                        schema=arrow_schema)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict = {}
        for batch in batches:
            for k, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                acc = states.get(k)
                states[k] = seq_op(make_zero() if acc is None else acc, v)
            if len(states) > max_keys_in_memory:
                yield from emit(states).to_batches()
                states = {}
        if states:
            yield from emit(states).to_batches()

    def merge(rows: pa.Table) -> pa.Table:
        partials = zip(*(rows.column(n).to_pylist() for n in names))
        return emit({rows.column(key)[0].as_py(): functools.reduce(comb_op, partials, make_zero())})

    partials = df.select(key, value).mapInArrow(fold, out_schema)
    return partials.groupBy(key).applyInArrow(merge, out_schema)
