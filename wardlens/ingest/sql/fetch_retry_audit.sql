WITH attempts AS (
    SELECT pull_id, page_offset, attempt,
           coalesce(http_status < 400 AND json_valid(body), false) AS succeeded
    FROM api_responses
    WHERE attempt BETWEEN 1 AND 4
    QUALIFY row_number() OVER (PARTITION BY pull_id, page_offset, attempt ORDER BY response_id) = 1
), pages AS (
    SELECT pull_id, count(*) FILTER (NOT settled) AS failures,
           sum(1 << attempt) FILTER (NOT settled) AS waited
    FROM (
        SELECT *, bool_or(succeeded) OVER (PARTITION BY pull_id, page_offset ORDER BY attempt)
                      AS settled
        FROM attempts
    )
    GROUP BY pull_id, page_offset
)
SELECT pull_id, count(failures) AS pages_requested,
       coalesce(sum(failures), 0)::BIGINT AS failed_attempts,
       count(*) FILTER (failures = 4) AS pages_given_up,
       coalesce(sum(waited), 0)::BIGINT AS backoff_seconds
FROM dataset_pulls LEFT JOIN pages USING (pull_id)
GROUP BY pull_id
