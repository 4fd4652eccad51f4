"""Helpers for building small test input tables and comparing results."""

import datetime as dt
import io
import json
import warnings
import zipfile
from collections import Counter
from contextlib import redirect_stdout
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from answerlake.model import INPUT_SCHEMAS

LANDED_AT = dt.datetime(2021, 7, 1)


def append_input_rows(data_dir, table_name, rows):
    """Atomically append dicts to an input table as a new Parquet file; missing columns are null."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / ".arriving")
    (table_dir / ".arriving").rename(part_path)


def write_lake(data_dir, **tables):
    """Write every input table, creating an empty table for any that is omitted."""
    for name in INPUT_SCHEMAS:
        append_input_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


@cache
def read_lake(data_dir):
    """Read every input table as a list of dicts."""
    paths = {name: Path(data_dir, f"{name}.parquet") for name in INPUT_SCHEMAS}
    return {
        name: pq.read_table(path).to_pylist()
        for name, path in paths.items()
        if path.exists()
    }


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    """Build a ZIP from (path, content) pairs, writing content as JSON unless it is str or bytes."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for path, content in members:
            data = content if isinstance(content, (str, bytes)) else json.dumps(content)
            archive.writestr(zipfile.ZipInfo(path), data, compression)
    return buffer.getvalue()


def make_archive_row(archive_id, members):
    """Build an ``export_archives`` row from ZIP members or raw bytes."""
    content = members if isinstance(members, bytes) else make_zip(members)
    name = f"{archive_id}.zip"
    return {
        "archive_id": archive_id,
        "file_name": name,
        "landed_at": LANDED_AT,
        "content": content,
    }


def make_archives_df(spark, archives):
    """Build an archives DataFrame from a mapping of archive ID to ZIP members or raw bytes."""
    rows = [
        make_archive_row(archive_id, members)
        for archive_id, members in archives.items()
    ]
    return spark.createDataFrame(rows, INPUT_SCHEMAS["export_archives"])


def make_export_file_row(folder_id, path, content):
    """Build an ``export_files`` row, encoding non-string content as JSON."""
    text = content if isinstance(content, str) else json.dumps(content)
    return {
        "folder_id": folder_id,
        "path": path,
        "modified_at": LANDED_AT,
        "content": text,
    }


def listed(project_id, **overrides):
    """Build a project list record that passes the jobs' default filters."""
    return {
        "id": project_id,
        "entity_id": 10,
        "entity_name": "A Fund",
        "template_name": "Infrastructure Year End",
        "status": "Completed",
        "created_at": "2020-09-01T08:00:00",
        **overrides,
    }


def tree(root_dir):
    """Map the relative path of every file under a directory to its bytes."""
    files = (path for path in Path(root_dir).rglob("*") if path.is_file())
    return {str(path.relative_to(root_dir)): path.read_bytes() for path in files}


def quarantined_problems(workspace):
    """Return the sorted ``problem`` values from a workspace's quarantine table."""
    return sorted(row.problem for row in workspace.quarantine.read().collect())


def get_physical_plan(df, mode="simple"):
    """Return a DataFrame's physical plan; after ``collect``, this is the final AQE plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_rows(df, expected):
    """Assert that the rows equal the expected dicts on ``df.columns``, ignoring row order."""

    def count_rows(rows):
        return Counter(
            tuple(
                f"{row[c]:.9g}" if isinstance(row[c], float) else row[c]
                for c in columns
            )
            for row in rows
        )

    columns = df.columns
    actual_rows = count_rows(df.toArrow().to_pylist())
    expected_rows = count_rows(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not unexpected and not missing, (
        f"{columns}\n{len(unexpected)} unexpected: {unexpected[:3]}\n"
        f"{len(missing)} lacking: {missing[:3]}"
    )
