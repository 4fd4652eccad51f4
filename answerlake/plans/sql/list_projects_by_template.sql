-- The current projects of one template that were completed in a date range.
WITH current_projects AS (
    SELECT * FROM project_records
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY export_id DESC, record_pos DESC) = 1
)
SELECT
    id, entity_id, entity_name, template_name, status, created_at, started_at, completed_at,
    custom_fields, export_id
FROM current_projects
WHERE template_name = 'Infrastructure Year End'
    AND completed_at::DATE BETWEEN '2020-06-30' AND '2020-12-31'
