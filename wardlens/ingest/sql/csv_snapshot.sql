-- uses: record_fields, ingest_snapshots
SELECT pull_id, field AS column_name,
       (row_number() OVER (PARTITION BY pull_id ORDER BY field))::INT AS position,
       records AS row_count, count(*) FILTER (cell <> '') AS filled_cells,
       coalesce(sum(length(cell)), 0)::BIGINT AS characters
FROM record_fields JOIN ingest_snapshots USING (pull_id)
GROUP BY pull_id, field, records
