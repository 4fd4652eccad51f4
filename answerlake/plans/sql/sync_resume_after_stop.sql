-- The keyed table once it has been brought up to the snapshot, and what was done to each row.
WITH saved AS (
    SELECT
        coalesce(entity_id::VARCHAR, 'None') AS partition_key, id::VARCHAR AS row_key,
        struct_pack(
            id, entity_id, entity_name, template_name, status, created_at, started_at, completed_at
        ) AS state
    FROM project_snapshot
), keyed AS (
    SELECT
        partition_key, row_key,
        struct_pack(
            id, entity_id, entity_name, template_name, status, created_at, started_at, completed_at
        ) AS state
    FROM keyed_projects
)
SELECT
    partition_key, row_key, unnest(coalesce(saved.state, keyed.state)),
    CASE
        WHEN keyed.row_key IS NULL THEN 'inserted'
        WHEN saved.row_key IS NOT NULL AND saved.state IS DISTINCT FROM keyed.state THEN 'replaced'
        ELSE 'kept'
    END AS action
FROM saved
FULL JOIN keyed USING (partition_key, row_key)
