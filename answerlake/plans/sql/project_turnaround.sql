-- Per template and month, how far questionnaires got and how many days they took.
WITH current_projects AS (
    SELECT * FROM project_records
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY export_id DESC, record_pos DESC) = 1
), timed AS (
    SELECT
        *,
        if(completed_at >= started_at, epoch(completed_at - started_at) / 86400, NULL) AS days
    FROM current_projects
)
SELECT
    template_name, date_trunc('month', created_at)::DATE AS month,
    count(*) AS n_projects, count(started_at) AS n_started, count(completed_at) AS n_completed,
    count(*) FILTER (lower(status) = 'approved') AS n_approved,
    (quantile_disc(days, 0.5) - quantile_disc(-days, 0.5)) / 2 AS median_days,
    max(days) AS max_days
FROM timed
GROUP BY ALL
