-- The answers added, changed or removed from one export of a project to the next.
WITH answers AS (
    SELECT
        project_id, export_id, question_id, sequence_id, response[1].value AS value,
        [[item.value, item.table_data] FOR item IN coalesce(response, [])] AS items
    FROM response_records
    WHERE project_id IS NOT NULL AND question_id IS NOT NULL AND sequence_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY project_id, export_id, question_id, sequence_id ORDER BY record_pos DESC
    ) = 1
), steps AS (
    SELECT *, lag(export_id) OVER (PARTITION BY project_id ORDER BY export_id) AS previous_export_id
    FROM (SELECT DISTINCT project_id, export_id FROM answers)
    QUALIFY previous_export_id IS NOT NULL
), later AS (
    SELECT * FROM steps JOIN answers USING (project_id, export_id)
), earlier AS (
    SELECT s.*, a.* EXCLUDE (project_id, export_id)
    FROM steps s
    JOIN answers a ON a.project_id = s.project_id AND a.export_id = s.previous_export_id
)
SELECT
    project_id, export_id, question_id, sequence_id, previous_export_id,
    CASE
        WHEN earlier.items IS NULL THEN 'added'
        WHEN later.items IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change,
    earlier.value AS old_value, later.value AS new_value
FROM later
FULL JOIN earlier USING (project_id, export_id, previous_export_id, question_id, sequence_id)
WHERE later.items IS DISTINCT FROM earlier.items
