-- uses: newest_hospitals
SELECT * EXCLUDE (record_id, snapshot_at), TIMESTAMP '2027-01-01' AS loaded_at
FROM newest_hospitals
