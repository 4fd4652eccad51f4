-- The keyed rows of completed projects that were written since a given day.
SELECT * FROM keyed_projects
WHERE status = 'Completed' AND written_at >= TIMESTAMP '2020-06-30 00:00:00'
