-- Each grid answer with the grid of the first answer to its question in its questionnaire.
WITH items AS (
    SELECT
        export_id, record_pos, project_id, question_id, response_type,
        (generate_subscripts(response, 1) - 1)::INTEGER AS item_pos,
        unnest(response) AS item
    FROM (SELECT DISTINCT * FROM response_records)
    WHERE project_id IS NOT NULL AND question_id IS NOT NULL
)
SELECT
    export_id, record_pos, item_pos, project_id, question_id,
    first_value(record_pos) OVER question AS source_record_pos,
    first_value(item_pos) OVER question AS source_item_pos,
    first_value(item.table_data) OVER question AS table_data,
    first_value(item.table_data) OVER question IS DISTINCT FROM item.table_data AS differs
FROM items
WINDOW question AS (PARTITION BY export_id, project_id, question_id ORDER BY record_pos, item_pos)
QUALIFY response_type IN ('type_grid', 'type_dynamicgrid')
