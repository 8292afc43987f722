"""Helpers for running vectorised Python inside Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stoplake.llm.arrays import is_run_start

# Intermediate arrays are many times larger than the input text, so tasks process it in chunks of about this size.
CHUNK_BYTES = 1 << 20

_MAX_PARTIAL_SUMS = 16_384
_STRIPE_VALUES = 4_096


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive row slices that each hold at most ``chunk_bytes`` plus one text. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        is_run_start((np.cumsum(sizes) - sizes) // chunk_bytes)
    ).tolist()
    return list(map(slice, starts, [*starts[1:], len(texts)]))


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Yield the ``text`` column of a task's batches in chunks."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"]):
            yield batch["text"][row_slice]


def map_texts(
    text: Column, map_fn: Callable[[pa.Array], Any], result_type: str
) -> Column:
    """Apply ``map_fn`` to ``text`` as an Arrow UDF. It receives a chunk of texts and must return one value per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(map_fn(texts[row_slice]), arrow_type)
            for row_slice in chunk_slices(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(map_batch, spark_type)(text)


def sum_over_texts(
    docs: DataFrame, add: Callable[[np.ndarray, pa.Array], None], shape: tuple[int, ...]
) -> np.ndarray:
    """Aggregate ``docs.text`` into an array of fixed ``shape`` by calling ``add(total, texts)`` on each chunk.

    Each task computes a partial sum. These are reduced in fixed-size stripes on the executors, and only the final sum
    is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for texts in iter_text_chunks(batches):
            add(total, texts)
        stripes = np.split(
            total.ravel(), range(_STRIPE_VALUES, total.size, _STRIPE_VALUES)
        )
        if nonzero_stripes := {
            index: stripe.tobytes()
            for index, stripe in enumerate(stripes)
            if stripe.any()
        }:
            yield pa.record_batch(
                {
                    "stripe": list(nonzero_stripes),
                    "values": list(nonzero_stripes.values()),
                }
            )

    def sum_stripe(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(values.as_buffer())
            for batch in batches
            for values in batch["values"]
        )
        yield pa.record_batch({"stripe": [key[0].as_py()], "values": [total.tobytes()]})

    schema = "stripe long, values binary"
    partial_sums = (
        docs.select("text")
        .coalesce(_MAX_PARTIAL_SUMS)
        .mapInArrow(sum_partition, schema)
    )
    result = np.zeros(shape)
    for stripe, values in (
        partial_sums.groupBy("stripe").applyInArrow(sum_stripe, schema).collect()
    ):
        result.ravel()[stripe * _STRIPE_VALUES :][:_STRIPE_VALUES] = np.frombuffer(
            values
        )
    return result
