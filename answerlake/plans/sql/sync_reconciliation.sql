-- Every key pair on which the snapshot and the keyed table disagree.
WITH saved AS (
    SELECT
        partition_key, row_key,
        struct_pack(
            id, entity_id, entity_name, template_name, status, created_at, started_at, completed_at
        ) AS state
    FROM project_snapshot
), keyed AS (
    SELECT
        partition_key, row_key, written_at,
        struct_pack(
            id, entity_id, entity_name, template_name, status, created_at, started_at, completed_at
        ) AS state
    FROM keyed_projects
), disagreeing AS (
    SELECT partition_key, row_key, written_at, saved.row_key IS NOT NULL AS is_saved
    FROM saved
    FULL JOIN keyed USING (partition_key, row_key)
    WHERE saved.state IS DISTINCT FROM keyed.state
)
SELECT
    d.partition_key, d.row_key,
    CASE
        WHEN d.written_at IS NULL THEN 'unwritten'
        WHEN d.is_saved THEN 'differs'
        WHEN saved.row_key IS NOT NULL THEN 'left_behind'
        ELSE 'unknown'
    END AS problem,
    saved.partition_key AS snapshot_partition_key, d.written_at
FROM disagreeing d
LEFT JOIN saved ON saved.row_key = d.row_key
