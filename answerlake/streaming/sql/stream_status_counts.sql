-- Current questionnaires per template and status, once all records have arrived.
WITH current_projects AS (
    SELECT * FROM project_records
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY export_id DESC, record_pos DESC) = 1
)
SELECT
    template_name, lower(status) AS status,
    count(*) AS n_projects, min(created_at) AS oldest_created_at
FROM current_projects
GROUP BY ALL
