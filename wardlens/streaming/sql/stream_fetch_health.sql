SELECT dataset_name, date_trunc('hour', fetched_at) AS hour_start, count(*) AS requests,
       count(*) - count(http_status) AS timeouts,
       count(*) FILTER (http_status >= 400) AS http_errors,
       count(*) FILTER (http_status < 400 AND json_valid(body) IS NOT TRUE) AS bad_bodies
FROM api_responses LEFT JOIN dataset_pulls USING (pull_id)
GROUP BY dataset_name, hour_start
