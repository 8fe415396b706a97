-- uses: response_pages, ingest_snapshots
WITH RECURSIVE deciding AS (
    SELECT *, coalesce(http_status < 400 AND shape NOT IN ('no_body', 'invalid'), false) AS is_page
    FROM response_pages
    WHERE attempt BETWEEN 1 AND 4
    QUALIFY row_number() OVER (
        PARTITION BY pull_id, page_offset
        ORDER BY is_page DESC, if(is_page, attempt, -attempt), response_id) = 1
), walked AS (
    SELECT pull_id, 0::BIGINT AS page_offset, 0::BIGINT AS records_lost
    FROM ingest_snapshots WHERE status = 'failed'
    UNION ALL
    SELECT pull_id, page_offset + 500, records_lost + len(records)
    FROM walked JOIN deciding USING (pull_id, page_offset)
    WHERE is_page AND len(records) >= 500
)
SELECT pull_id, dataset_name, dataset_id, page_offset, records_lost,
       CASE WHEN response_id IS NULL THEN 'no_response' WHEN is_page THEN 'bad_shape'
            WHEN http_status IS NULL THEN 'timeout' WHEN http_status >= 400 THEN 'http_error'
            ELSE 'bad_body' END AS cause,
       response_id, attempt, http_status, body
FROM (FROM walked QUALIFY page_offset = max(page_offset) OVER (PARTITION BY pull_id))
JOIN dataset_pulls USING (pull_id)
LEFT JOIN deciding USING (pull_id, page_offset)
