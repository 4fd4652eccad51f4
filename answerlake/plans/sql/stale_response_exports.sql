-- Copies of a project that arrived after a copy with newer answers.
WITH copies AS (
    SELECT
        project_id, export_id, max(updated_at) AS newest_edit,
        export_id = max(export_id) OVER (PARTITION BY project_id) AS is_last
    FROM response_records
    WHERE project_id IS NOT NULL AND updated_at IS NOT NULL
    GROUP BY project_id, export_id
)
SELECT
    stale.project_id, stale.export_id, stale.newest_edit,
    better.export_id AS better_export_id, better.newest_edit AS better_edit, stale.is_last
FROM copies stale
JOIN copies better
    ON better.project_id = stale.project_id
    AND better.export_id < stale.export_id
    AND better.newest_edit > stale.newest_edit
QUALIFY row_number() OVER (
    PARTITION BY stale.project_id, stale.export_id
    ORDER BY better.newest_edit DESC, better.export_id DESC
) = 1
