"""Apply a small Python function to rows that each contain or reference a whole file."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 4096
_BATCH_BYTES = 1 << 20
_TASK_BYTES = 128 << 20
_FILES_PER_TASK = 20_000


def map_files(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Pass each partition's rows to ``func`` as dicts and return the yielded dicts as a DataFrame.

    Rows cross the JVM boundary as Arrow batches. In addition to the input batch, which is limited
    by ``spark.sql.execution.arrow.maxBytesPerBatch``, a task buffers about 1 MB of file content in
    each direction, or one file if that is larger. Columns missing from a dict are null.
    """
    spark = df.sparkSession
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in _iter_row_dicts(batch))
        for chunk in _chunk_rows(func(input_rows)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)
        # Workers are reused across tasks, so an idle one would otherwise retain its Arrow memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def repartition_by_file_size(files_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition file metadata rows based on total file size (``n_bytes``) and file count.

    By default, Spark would size tasks by the small metadata rows, not by the files they load.
    """
    n_bytes, n_files = files_df.agg(F.sum("n_bytes"), count("*")).first()
    n_cores = files_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = (n_bytes or 0) // _TASK_BYTES + n_files // _FILES_PER_TASK + 1
    return files_df.repartition(max(n_tasks, min(n_cores, n_files)), *keys)


def column_ddl(df: DataFrame, name: str) -> str:
    """Return the DDL definition of a column, using its type in ``df``."""
    return f"{name} {df.schema[name].dataType.simpleString()}"


def _iter_row_dicts(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield a batch's rows as dicts, converting in slices to avoid copying all files at once."""
    if batch.num_rows <= 1 or batch.nbytes <= _BATCH_BYTES:
        yield from batch.to_pylist()
    else:
        midpoint = batch.num_rows // 2
        yield from _iter_row_dicts(batch.slice(0, midpoint))
        yield from _iter_row_dicts(batch.slice(midpoint))


def _chunk_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    chunk, n_bytes = [], 0
    for row in rows:
        chunk.append(row)
        n_bytes += len(row.get("content") or b"")
        if len(chunk) >= _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk
