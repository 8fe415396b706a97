-- uses: completed_pages
SELECT 'raw_' || dataset_name AS table_name, started_at AS snapshot_at,
       sum(len(completed_pages.records))::BIGINT AS records, max(fetched_at) AS last_received_at
FROM completed_pages JOIN dataset_pulls USING (pull_id)
WHERE dataset_name IN ('hospitals', 'readmissions') AND len(completed_pages.records) > 0
GROUP BY ALL
