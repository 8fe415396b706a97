-- uses: response_pages
-- Read each pull page by page, as a client would, and keep the pulls that reach a short page.
WITH RECURSIVE answers AS (
    SELECT pull_id, page_offset, fetched_at, records
    FROM response_pages
    WHERE http_status < 400 AND attempt BETWEEN 1 AND 4 AND shape NOT IN ('no_body', 'invalid')
    QUALIFY row_number() OVER (PARTITION BY pull_id, page_offset ORDER BY attempt, response_id) = 1
), walked AS (
    SELECT answers.*
    FROM answers JOIN dataset_pulls USING (pull_id)
    WHERE page_offset = 0 AND NOT starts_with(dataset_id, 'REPLACE_WITH')
    UNION ALL
    SELECT answers.*
    FROM walked JOIN answers
        ON answers.pull_id = walked.pull_id AND answers.page_offset = walked.page_offset + 500
    WHERE len(walked.records) >= 500
)
SELECT * FROM walked WHERE pull_id IN (SELECT pull_id FROM walked WHERE len(records) < 500)
