-- Finished projects that the snapshot lacks, and whether the next sync would fetch them.
WITH current_projects AS (
    SELECT * FROM project_records
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY export_id DESC, record_pos DESC) = 1
)
SELECT
    id, entity_id, entity_name, template_name, status, created_at, started_at, completed_at,
    CASE
        WHEN created_at IS NULL
            OR created_at::DATE NOT BETWEEN DATE '2021-06-30' - 365 AND DATE '2021-06-30'
            THEN 'outside_window'
        WHEN lower(status) IS DISTINCT FROM 'completed' THEN 'other_status'
        ELSE 'next_sync'
    END AS reason
FROM current_projects
WHERE completed_at::DATE <= '2021-06-30' AND id NOT IN (SELECT id FROM project_snapshot)
