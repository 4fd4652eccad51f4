-- Each project's last record among those that had landed by the end of a day.
SELECT
    id, entity_id, entity_name, template_name, status, created_at, started_at, completed_at,
    export_id, landed_at
FROM project_records
WHERE id IS NOT NULL AND landed_at::DATE <= '2020-12-31'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY export_id DESC, record_pos DESC) = 1
