-- All current projects with their current response records.
WITH current_projects AS (
    SELECT * FROM project_records
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY export_id DESC, record_pos DESC) = 1
), current_responses AS (
    SELECT DISTINCT * FROM response_records
    WHERE project_id IS NOT NULL
    QUALIFY export_id = max(export_id) OVER (PARTITION BY project_id)
)
SELECT
    p.id, p.entity_id, p.entity_name AS entity_name_x, p.template_name, p.status,
    p.created_at, p.started_at, p.completed_at, p.export_id AS export_id_x,
    r.project_id, r.entity_name AS entity_name_y, r.section_id, r.section_name,
    r.subsection_id, r.subsection_name, r.sequence_id, r.question_id, r.response_type, r.text,
    r.updated_at, r.export_id AS export_id_y, r.record_pos AS record_pos_y,
    len(r.response)::INTEGER AS n_items
FROM current_projects p
JOIN current_responses r ON r.project_id = p.id
