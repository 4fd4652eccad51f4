"""Expected output of jobs with exact results, computed from SQL or brute-force references."""

from pathlib import Path

import duckdb
from pyspark.sql.types import StructType

from answerlake.jobs import discover_jobs, get_sql_definitions
from answerlake.model import INPUT_SCHEMAS
from tests.brute_force import answers, archives, documents, funds
from tests.lakes import read_lake

SQL_DEFINITIONS = get_sql_definitions()
BRUTE_FORCE_JOBS = {
    name: getattr(module, name)
    for module in (answers, archives, documents, funds)
    for name in discover_jobs()
    if hasattr(module, name)
}


def run_sql(sql, data_dir):
    """Run DuckDB SQL over the input tables and return its rows as dicts."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(table)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def expected_columns(job_name):
    """Return the column names and types of a job's default result, in order."""
    blocks = Path(__file__).with_name("result_columns.txt").read_text().split("\n\n")
    ddl = dict(block.split(":\n") for block in blocks)[job_name]
    return [
        (field.name, field.dataType.simpleString()) for field in StructType.fromDDL(ddl)
    ]


def expected_rows(job_name, data_dir):
    """Return the rows of a job's default result as dicts."""
    if job_name in SQL_DEFINITIONS:
        return run_sql(SQL_DEFINITIONS[job_name], data_dir)
    return list(BRUTE_FORCE_JOBS[job_name](read_lake(data_dir)))
