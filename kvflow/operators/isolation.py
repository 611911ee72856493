"""Run a user function over many records although some make it fail."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def outcomes(fn: Callable[[list], list], values: list) -> tuple[list, list]:
    """`fn`'s result for each value, and the message of the error that it alone causes.

    A list that fails is halved until the failing values stand alone, so each of
    them costs as many calls as its list can be halved, and the others few.
    """
    results, errors = [None] * len(values), [None] * len(values)
    open_ = [(0, len(values))] if values else []
    while open_:
        start, stop = open_.pop()
        try:
            found = list(fn(values[start:stop]))
            if len(found) != stop - start:
                raise ValueError(f"{len(found)} results for {stop - start} values")
            results[start:stop] = found
        except Exception as failure:
            if stop - start == 1:
                errors[start] = str(failure) or type(failure).__name__
            else:
                middle = (start + stop) // 2
                open_ += [(start, middle), (middle, stop)]
    return results, errors


def isolate_failures(df: DataFrame, fn: Callable[[list], list], value: str = "value", result_type: str = "string") -> DataFrame:
    """`df` with `result` and `error` for each row.

    `fn` takes a list of values and returns as many results, or fails. It is a
    black box; a row gets an error only if `fn` fails on its value alone.
    """
    schema = df.select("*", F.lit(None).cast(result_type).alias("result"), F.lit(None).cast("string").alias("error")).schema

    def run(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_type

        kind = to_arrow_type(schema["result"].dataType)
        for batch in batches:
            results, errors = outcomes(fn, batch.column(batch.schema.get_field_index(value)).to_pylist())
            names = [*batch.schema.names, "result", "error"]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(results, kind), pa.array(errors, pa.string())], names)

    return df.mapInArrow(run, schema)
