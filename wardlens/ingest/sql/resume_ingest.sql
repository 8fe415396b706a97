-- uses: ingest_snapshots
SELECT pull_id, snapshot_name, if(started_at < TIMESTAMP '2026-12-01', 1, 2) AS finished_in_run,
       records AS json_records, records AS csv_records
FROM ingest_snapshots JOIN dataset_pulls USING (pull_id)
WHERE status = 'saved'
