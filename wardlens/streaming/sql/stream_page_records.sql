-- uses: response_pages
SELECT response_id, place::INT AS position, pull_id, page_offset,
       len(list_distinct(json_keys(record)))::INT AS field_count, record::VARCHAR AS record
FROM (
    SELECT response_id, pull_id, page_offset, unnest(records) AS record,
           generate_subscripts(records, 1) AS place
    FROM response_pages
    WHERE http_status < 400
)
