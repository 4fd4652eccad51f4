-- Each project's edit times, grouped into sessions by pauses of more than 30 minutes.
WITH times AS (
    SELECT *, lag(updated_at) OVER (PARTITION BY project_id ORDER BY updated_at) AS previous
    FROM (SELECT DISTINCT project_id, updated_at FROM response_records)
    WHERE project_id IS NOT NULL AND updated_at IS NOT NULL
), numbered AS (
    SELECT
        *,
        count(*) FILTER (updated_at > previous + INTERVAL 30 MINUTE)
            OVER (PARTITION BY project_id ORDER BY updated_at) AS session
    FROM times
)
SELECT
    project_id, min(updated_at) AS session_start, max(updated_at) AS session_end,
    count(*) AS n_edit_times
FROM numbered
GROUP BY project_id, session
