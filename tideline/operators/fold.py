"""A rolling reduce or fold per key, with a function that the caller supplies."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def rolling_fold(
    df: DataFrame,
    fn: Callable[[object, object], object],
    *,
    keys: list[str],
    order: list[str],
    value: str,
    result: str,
    result_type: str = "double",
    start: object = None,
) -> DataFrame:
    """Add ``result``: the state of its key after each row, in ``order``.

    The state after a row is ``fn(previous state, value)``. Without ``start`` a
    key's first value is its first state (a reduce); with it, ``fn`` is applied to
    ``start`` and the first value (a fold). Null keys are a key of their own, and
    null values are passed to ``fn`` like others; no rows give no rows.

    Spark sorts the rows by key and order, on disk where needed, and a task reads
    them once, holding one state and one batch. All rows of a key pass through one
    task, as nothing is known of ``fn``: where a few keys hold most rows and the
    aggregate is a sum, count, minimum or maximum, use ``scan.running``.
    """
    schema = T.StructType([*df.schema.fields, T.StructField(result, T._parse_datatype_string(result_type))])
    nothing = object()

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = nothing, nothing
        for batch in batches:
            states = []
            for row_key, current in zip(zip(*(batch[k].to_pylist() for k in keys)), batch[value].to_pylist()):
                if row_key != key:
                    key, state = row_key, nothing if start is None else start
                state = current if state is nothing else fn(state, current)
                states.append(state)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(states, kind)], [*batch.schema.names, result])

    from pyspark.sql.pandas.types import to_arrow_type

    kind = to_arrow_type(schema[result].dataType)
    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(fold, schema)
