-- Master data of all questions: latest wording and place, usual type, and use.
WITH current_responses AS (
    SELECT DISTINCT * FROM response_records
    WHERE project_id IS NOT NULL
    QUALIFY export_id = max(export_id) OVER (PARTITION BY project_id)
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY updated_at NULLS FIRST, export_id, record_pos) AS recency
    FROM current_responses
    WHERE question_id IS NOT NULL
), usual_types AS (
    SELECT question_id, response_type AS usual_type
    FROM ranked
    WHERE response_type IS NOT NULL
    GROUP BY question_id, response_type
    QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY count(*) DESC, response_type) = 1
)
SELECT
    question_id,
    arg_max(text, recency) AS text,
    arg_max(section_name, recency) AS section_name,
    arg_max(subsection_name, recency) AS subsection_name,
    any_value(usual_type) AS response_type,
    count(DISTINCT ranked.text) AS n_wordings,
    count(DISTINCT project_id) AS n_projects,
    coalesce(sum(len(response)), 0)::BIGINT AS n_answers
FROM ranked
LEFT JOIN usual_types USING (question_id)
GROUP BY question_id
