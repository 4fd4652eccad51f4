"""Path expressions for the directory layout of an export, whether zipped or extracted.

::

    projects.json
    <id>_<entity name without spaces>/responses/responses.json
    <id>_<entity name without spaces>/documents/<name>
    <id>_<entity name without spaces>/notes/<name>
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_remove,
    concat,
    lit,
    regexp_substr,
    replace,
    split,
    when,
)

# File and folder names that the questionnaire service uses in an export.
PROJECT_LIST_FILE = "projects.json"
RESPONSE_FILE = "responses.json"
RESPONSE_SUFFIX = "/responses/responses.json"
DOCUMENTS_FOLDER = "/documents/"
NOTES_FOLDER = "/notes/"


def response_path(project_id: Column, entity_name: Column) -> Column:
    """Return the export path of a project's responses file, or null if either input is null."""
    name = replace(entity_name, lit(" "), lit(""))
    return concat(project_id.cast("string"), lit("_"), name, lit(RESPONSE_SUFFIX))


def classify_member(path: Column) -> Column:
    """Classify a path by its suffix as 'responses', 'projects' or 'other'."""
    return (
        when(path.endswith(RESPONSE_FILE), "responses")
        .when(path.endswith(PROJECT_LIST_FILE), "projects")
        .otherwise("other")
    )


def extract_project_id(path: Column, allow_padding: bool = False) -> Column:
    """Extract a path's project id prefix; zero-padded ids (``007_``) require ``allow_padding``."""
    id_pattern = "[0-9]{1,18}" if allow_padding else "(?:0|[1-9][0-9]{0,17})"
    return regexp_substr(path, lit(rf"\A{id_pattern}(?=_)")).cast("bigint")


def is_file(path: Column) -> Column:
    """Check whether a zip entry is a file rather than a directory."""
    return ~path.endswith("/")


def is_unsafe_path(path: Column) -> Column:
    """Check whether writing to a path could escape the target directory (path traversal)."""
    return path.startswith("/") | array_contains(split(path, "/"), "..")


def normalize_path(path: Column) -> Column:
    """Remove empty and ``.`` segments from a safe path, so ``./a//b`` becomes ``a/b``."""
    return array_join(array_remove(array_remove(split(path, "/"), "."), ""), "/")
