-- The stored snapshot with all project records appended, reduced to the last row per id.
WITH appended AS (
    SELECT * EXCLUDE (partition_key, row_key) FROM project_snapshot
    UNION ALL BY NAME
    SELECT * FROM project_records WHERE id IS NOT NULL
)
SELECT
    id, entity_id, entity_name, template_name, status, created_at, started_at, completed_at,
    coalesce(entity_id::VARCHAR, 'None') AS partition_key, id::VARCHAR AS row_key, export_id
FROM appended
QUALIFY row_number() OVER (PARTITION BY id ORDER BY export_id DESC NULLS LAST, record_pos DESC) = 1
