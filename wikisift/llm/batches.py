"""Apply vectorized functions to the text column of a DataFrame in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wikisift.llm.corpus import sanitized_text, with_struct_fields
from wikisift.session import ship_package

# Sized so that arrays with one element per byte of a chunk fit in the CPU cache.
CHUNK_BYTES = 1 << 18
_ROW_OVERHEAD_BYTES = 64
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the Python workers and cap the Arrow batch size unless already configured."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of at most ``chunk_bytes`` of ``text``, plus one row."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        chunk_starts = np.flatnonzero(
            np.diff((np.cumsum(row_sizes) - row_sizes) // chunk_bytes, prepend=-1)
        )
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_texts(
    documents: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable],
    schema: str,
    /,
    **inputs: Column,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` in an Arrow UDF, without a shuffle.

    ``func`` receives a chunk with ``text`` and any additional ``inputs``, and returns one sequence of
    values per output column.
    """
    prepare_workers(documents.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks(map(pa.RecordBatch.from_struct_array, batches)):
            columns = zip(func(chunk), fields, strict=True)
            yield pa.StructArray.from_arrays(
                [pa.array(v, field.type) for v, field in columns], fields=fields
            )

    input_struct = F.struct(
        sanitized_text(), *(column.alias(name) for name, column in inputs.items())
    )
    return with_struct_fields(
        documents, F.arrow_udf(process_batches, result_type)(input_struct)
    )
