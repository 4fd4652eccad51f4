-- Each response record with the records of its project in the same export.
SELECT DISTINCT
    p.export_id, p.record_pos AS project_pos, r.record_pos, r.project_id,
    p.entity_id, p.template_name, p.status,
    r.question_id, r.response_type, r.updated_at, len(r.response)::INTEGER AS n_items
FROM project_records p
JOIN response_records r ON r.export_id = p.export_id AND r.project_id = p.id
