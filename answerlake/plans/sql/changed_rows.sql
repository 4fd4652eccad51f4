-- The current projects that the keyed table does not hold in identical form.
WITH current_projects AS (
    SELECT * FROM project_records
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY export_id DESC, record_pos DESC) = 1
), addressed AS (
    SELECT
        coalesce(entity_id::VARCHAR, 'None') AS partition_key, id::VARCHAR AS row_key,
        id, entity_id, entity_name, template_name, status, created_at, started_at, completed_at
    FROM current_projects
), compared AS (
    SELECT
        p.*,
        if(k.row_key IS NULL, 'new', 'changed') AS change,
        CASE WHEN k.row_key IS NOT NULL THEN concat_ws(
            ',',
            if(p.completed_at IS DISTINCT FROM k.completed_at, 'completed_at', NULL),
            if(p.created_at IS DISTINCT FROM k.created_at, 'created_at', NULL),
            if(p.entity_id IS DISTINCT FROM k.entity_id, 'entity_id', NULL),
            if(p.entity_name IS DISTINCT FROM k.entity_name, 'entity_name', NULL),
            if(p.id IS DISTINCT FROM k.id, 'id', NULL),
            if(p.started_at IS DISTINCT FROM k.started_at, 'started_at', NULL),
            if(p.status IS DISTINCT FROM k.status, 'status', NULL),
            if(p.template_name IS DISTINCT FROM k.template_name, 'template_name', NULL)
        ) END AS changed_columns
    FROM addressed p
    LEFT JOIN keyed_projects k ON k.partition_key = p.partition_key AND k.row_key = p.row_key
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''
