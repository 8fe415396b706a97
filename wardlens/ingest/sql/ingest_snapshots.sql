-- uses: completed_pages
SELECT pull_id, dataset_name,
       CASE WHEN starts_with(dataset_id, 'REPLACE_WITH') THEN 'skipped'
            WHEN n IS NULL THEN 'failed' WHEN n = 0 THEN 'empty' ELSE 'saved' END AS status,
       coalesce(n, 0)::BIGINT AS records,
       CASE WHEN n > 0 THEN dataset_name || strftime(started_at, '_%Y%m%d_%H%M%S') END
           AS snapshot_name
FROM dataset_pulls
LEFT JOIN (SELECT pull_id, sum(len(records)) AS n FROM completed_pages GROUP BY ALL) USING (pull_id)
