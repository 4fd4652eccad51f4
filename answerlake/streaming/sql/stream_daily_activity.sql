-- Distinct edits and edited projects per day.
SELECT updated_at::DATE AS day, count(*) AS n_edits, count(DISTINCT project_id) AS n_projects
FROM (SELECT DISTINCT project_id, question_id, sequence_id, updated_at FROM response_records)
WHERE project_id IS NOT NULL AND updated_at IS NOT NULL
GROUP BY ALL
