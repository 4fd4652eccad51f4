-- Every version of each project, with the span of exports in which it held.
WITH states AS (
    SELECT
        id, export_id, landed_at,
        struct_pack(
            id, entity_id, entity_name, template_name, status, created_at, started_at, completed_at
        ) AS state
    FROM project_records
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, export_id ORDER BY record_pos DESC) = 1
), compared AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY export_id) AS opens
    FROM states
), numbered AS (
    SELECT *, (sum(opens::INTEGER) OVER (PARTITION BY id ORDER BY export_id))::INTEGER AS version
    FROM compared
), versions AS (
    SELECT
        id, state, version, min(export_id) AS from_export_id,
        arg_min(landed_at, export_id) AS valid_from, count(*) AS n_exports
    FROM numbered
    GROUP BY ALL
)
SELECT
    state.*, version,
    from_export_id, lead(from_export_id) OVER project AS to_export_id,
    valid_from, lead(valid_from) OVER project AS valid_to, n_exports
FROM versions
WINDOW project AS (PARTITION BY versions.id ORDER BY version)
