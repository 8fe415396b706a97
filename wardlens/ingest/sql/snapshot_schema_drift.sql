-- uses: paged_records
WITH pairs AS (
    SELECT pull_id, dataset_name, fields, lag(pull_id) OVER earlier AS previous_pull_id,
           lag(fields) OVER earlier AS previous_fields
    FROM (
        SELECT pull_id, list_distinct(flatten(list(json_keys(record)))) AS fields
        FROM paged_records
        GROUP BY pull_id
    ) JOIN dataset_pulls USING (pull_id)
    WINDOW earlier AS (PARTITION BY dataset_name ORDER BY started_at, pull_id)
)
SELECT pull_id, field, dataset_name, previous_pull_id,
       if(list_contains(fields, field), 'added', 'dropped') AS change
FROM (SELECT *, unnest(list_concat(fields, previous_fields)) AS field FROM pairs)
WHERE list_contains(fields, field) <> list_contains(previous_fields, field)
