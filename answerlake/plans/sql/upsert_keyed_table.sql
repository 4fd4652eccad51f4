-- The keyed table after every project record has been inserted or has replaced its row.
WITH writes AS (
    SELECT * FROM keyed_projects
    UNION ALL BY NAME
    SELECT *, coalesce(entity_id::VARCHAR, 'None') AS partition_key, id::VARCHAR AS row_key
    FROM project_records
    WHERE id IS NOT NULL
)
SELECT
    partition_key, row_key,
    id, entity_id, entity_name, template_name, status, created_at, started_at, completed_at,
    export_id
FROM writes
QUALIFY row_number() OVER (
    PARTITION BY partition_key, row_key ORDER BY export_id DESC NULLS LAST, record_pos DESC
) = 1
