-- uses: completed_pages
SELECT pull_id, row_number() OVER (PARTITION BY pull_id ORDER BY page_offset, place) AS record_no,
       page_offset, record ->> 'facility_id' AS facility_id, record::VARCHAR AS record
FROM (
    SELECT pull_id, page_offset, unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM completed_pages
)
