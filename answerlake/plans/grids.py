"""Jobs that process the grid answers in ``response_records``."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    count,
    equal_null,
    exists,
    get,
    greatest,
    inline,
    isnull,
    lit,
    negative,
    transform,
    when,
)

from answerlake.functions.grids import (
    extract_grid_cells,
    decode_grid,
    is_data_header,
    is_valid_grid,
    extract_grid_rows,
)
from answerlake.model import GRID_TYPES, ITEM_ORDER
from answerlake.operators.answers import (
    flatten,
    has_items,
    mark_invalid_grids,
    has_response_type,
)
from answerlake.operators.latest import (
    get_current_answers,
    deduplicate_records,
    keep_first,
)
from answerlake.operators.nulls import filter_not_null
from answerlake.operators.problems import mark_problem
from answerlake.operators.skew import skew_join
from answerlake.sinks.grid_tables import read_grid_cells, write_grid_tables
from answerlake.sinks.workspace import Workspace
from answerlake.sources.lake import Lake, ensure_parallelism

ASSETS_QUESTION = "Assets held at period end"
ASSETS_HEADERS = {
    "asset": "Asset",
    "sector": "Sector",
    "region": "Region",
    "value": "Value",
    "stake": "Stake",
}


def grid_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    keep_placeholders: bool = False,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Decode every grid of every export, rectangular or ragged, into one row per cell.

    Invalid grids are quarantined. ``keep_placeholders`` keeps the columns whose header contains
    "None".
    """
    records = ensure_parallelism(Lake(spark, data_dir).read("response_records")).filter(
        has_response_type(*GRID_TYPES)
    )
    Workspace(spark, work_dir, strict).quarantine.add(mark_invalid_grids(records))
    cells = inline(extract_grid_cells(col("table_data"), keep_placeholders))
    return flatten(records).select(*ITEM_ORDER, "project_id", "question_id", cells)


def grid_table(
    spark: SparkSession,
    data_dir: str,
    *,
    question: str = ASSETS_QUESTION,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Combine one question's current grids from all projects into a wide table.

    ``headers`` maps each output column to a grid header, which is matched regardless of position.
    Columns are extracted row by row, avoiding the shuffle of a pivot. Headers are predefined only
    for the default question; :func:`publish_grid_tables` infers them for any question.
    """
    if headers is None and question != ASSETS_QUESTION:
        raise ValueError(
            f"name the headers of {question!r}, or let publish_grid_tables find them"
        )
    headers = ASSETS_HEADERS if headers is None else headers
    question_filter = has_response_type(*GRID_TYPES) & (col("text") == question)
    grids = get_current_answers(
        Lake(spark, data_dir).read("response_records"), question_filter
    )
    rows = inline(extract_grid_rows(col("table_data"), headers))
    key_cols = ("project_id", "question_id", "sequence_id", "record_pos", "item_pos")
    return grids.select(*key_cols, rows).drop("is_list")


def publish_grid_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write each question's current grids as a wide table, inferring columns from their headers.

    The tables are written to a new version of ``grid_tables`` in the work directory; see
    ``sinks.grid_tables`` for how to read one. Invalid grids and those without a question ID are
    quarantined. Returns all cells read back from the written tables.
    """
    workspace = Workspace(spark, work_dir, strict)
    table_data = col("table_data")
    answers = get_current_answers(
        Lake(spark, data_dir).read("response_records"), has_response_type(*GRID_TYPES)
    )
    grids = answers.select("question_id", "project_id", *ITEM_ORDER, table_data)
    grids = mark_problem(grids, ~is_valid_grid(table_data), "invalid_grid", table_data)
    grids = mark_problem(grids, isnull("question_id"), "missing_id", table_data)
    valid_grids = workspace.quarantine.sift(grids)
    with workspace.versions("grid_tables").add_files() as location:
        files = write_grid_tables(valid_grids, location)
    return read_grid_cells(files)


def first_grid_per_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each grid answer to the first grid for the same project, export and question.

    This is what a consumer gets when looking up grids by question; ``differs`` flags answers whose
    own grid does not match that result.
    """
    join_keys = ["project_id", "export_id", "question_id"]
    records = filter_not_null(
        Lake(spark, data_dir).read("response_records"), *join_keys
    )
    first_items = records.filter(has_items("table_data")).select(
        *join_keys,
        col("record_pos").alias("source_record_pos"),
        get("response.table_data", 0).alias("source_grid"),
    )
    first_grids = keep_first(first_items, join_keys, ["source_record_pos"])
    grids = flatten(deduplicate_records(records.filter(has_response_type(*GRID_TYPES))))
    return skew_join(grids, first_grids, join_keys).select(
        *ITEM_ORDER,
        "project_id",
        "question_id",
        "source_record_pos",
        lit(0).alias("source_item_pos"),
        col("source_grid").alias("table_data"),
        (~equal_null("source_grid", "table_data")).alias("differs"),
    )


def grid_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count grids, rows, padded and surplus cells, and dropped headers by question and shape."""
    records = Lake(spark, data_dir).read("response_records")
    grids = get_current_answers(records, has_response_type(*GRID_TYPES)).withColumn(
        "grid", decode_grid(col("table_data"))
    )
    headers = col("grid.headers")
    rows = col("grid.rows")
    list_rows = F.filter(rows, lambda row: row["is_list"])
    width_diffs = transform(
        list_rows, lambda row: array_size(row["cells"]) - array_size(headers)
    )
    metrics = {
        "n_rows": array_size(rows),
        "n_padded": _sum_positive(transform(width_diffs, negative)),
        "n_surplus": _sum_positive(width_diffs),
        "n_dropped_headers": array_size(
            F.filter(headers, lambda name: ~is_data_header(name))
        ),
    }
    shape = (
        when(isnull("table_data"), "missing")
        .when(isnull("grid"), "invalid")
        .when(array_size(rows) == 0, "empty")
        .when(array_size(list_rows) < array_size(rows), "scalar")
        .when(exists(width_diffs, lambda diff: diff != 0), "ragged")
        .otherwise("regular")
    )
    return (
        grids.withColumns({"shape": shape, **metrics})
        .groupBy("question_id", "shape")
        .agg(
            count("*").alias("n_grids"),
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in metrics),
        )
    )


def _sum_positive(numbers: Column) -> Column:
    zero = lit(0)
    return aggregate(numbers, zero, lambda acc, x: acc + greatest(x, zero))
