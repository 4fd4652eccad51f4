-- Per export, how many projects were new, changed or merely sent again.
WITH states AS (
    SELECT
        id, export_id, record_pos,
        struct_pack(
            id, entity_id, entity_name, template_name, status, created_at, started_at, completed_at
        ) AS state
    FROM project_records
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, export_id ORDER BY record_pos DESC) = 1
), compared AS (
    SELECT
        export_id, record_pos,
        CASE
            WHEN lag(id) OVER project IS NULL THEN 'new'
            WHEN lag(state.entity_id) OVER project IS DISTINCT FROM state.entity_id THEN 'moved'
            WHEN lag(state) OVER project IS DISTINCT FROM state THEN 'edited'
            ELSE 'unchanged'
        END AS change
    FROM states
    WINDOW project AS (PARTITION BY id ORDER BY export_id)
)
SELECT
    export_id,
    count(*) AS n_records,
    count(*) FILTER (id IS NULL) AS n_without_id,
    count(*) FILTER (change = 'new') AS n_new,
    count(*) FILTER (change IN ('moved', 'edited')) AS n_changed,
    count(*) FILTER (change = 'unchanged') AS n_unchanged,
    count(*) FILTER (change = 'moved') AS n_moved
FROM (SELECT DISTINCT export_id, record_pos, id FROM project_records)
LEFT JOIN compared USING (export_id, record_pos)
GROUP BY export_id
