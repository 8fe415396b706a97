-- uses: newest_hospitals
SELECT * EXCLUDE (record_id, snapshot_at), snapshot_at, record_id FROM newest_hospitals
