"""Test that a task buffers only a few files in memory at a time. The files are synthetic."""

import tracemalloc

from pyspark.sql.functions import length, rpad

from answerlake.file_tasks import map_files
from tests.lakes import collect_tuples

N_FILES, FILE_BYTES = 400, 100_000
MAX_PEAK_MEMORY_BYTES = 5_000_000


def with_peak_memory(map_fn):
    """Wrap `map_fn` to add the task's peak Python memory usage so far to each output row."""

    def wrapper(rows):
        tracemalloc.start()
        try:
            for result in map_fn(rows):
                yield {**result, "peak": tracemalloc.get_traced_memory()[1]}
        finally:
            tracemalloc.stop()

    return wrapper


def test_input_files_are_not_all_copied_at_once(spark):
    def get_file_sizes(rows):
        return ({"id": row["id"], "n_bytes": len(row["content"])} for row in rows)

    files_df = spark.range(0, N_FILES, 1, 1).withColumn(
        "content", rpad("id", FILE_BYTES, "x")
    )
    actual = collect_tuples(
        map_files(
            files_df,
            with_peak_memory(get_file_sizes),
            "id BIGINT, n_bytes INT, peak BIGINT",
        )
    )
    assert [row[:2] for row in actual] == [(n, FILE_BYTES) for n in range(N_FILES)]
    assert (
        max(peak for *_, peak in actual) < N_FILES * FILE_BYTES + MAX_PEAK_MEMORY_BYTES
    )


def test_loaded_files_are_streamed_with_bounded_memory(spark):
    def load_files(rows):
        return ({**row, "content": str(row["id"]).ljust(FILE_BYTES)} for row in rows)

    schema = "id BIGINT, content STRING, peak BIGINT"
    files_df = map_files(
        spark.range(0, N_FILES, 1, 1), with_peak_memory(load_files), schema
    )
    actual = collect_tuples(files_df, "id", length("content"), "peak")
    assert [row[:2] for row in actual] == [(n, FILE_BYTES) for n in range(N_FILES)]
    assert max(peak for *_, peak in actual) < MAX_PEAK_MEMORY_BYTES


def test_preserves_content_and_order_for_mixed_file_sizes(spark):
    contents = [
        b"a",
        None,
        b"b" * 3_000_000,
        b"",
        b"c" * 700_000,
        b"d" * 2_000_000,
        b"e",
    ]
    files_df = spark.createDataFrame(
        [(content,) for content in contents], "content BINARY"
    )
    result_df = map_files(files_df.coalesce(1), iter, "content BINARY")
    assert [row.content for row in result_df.collect()] == contents
