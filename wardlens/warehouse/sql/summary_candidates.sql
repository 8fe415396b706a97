-- uses: raw_cells
-- A row per raw hospital record and measure group that has a value.
SELECT groups.* EXCLUDE (is_faulty), id.converted AS facility_id, id.snapshot_at, id.copies,
       groups.is_faulty OR id.is_faulty AS is_faulty
FROM (
    SELECT record_id, measure_group, bool_or(is_faulty) AS is_faulty,
           map_from_entries(list((column_name[length(measure_group) + 2:], converted))) AS v
    FROM raw_cells
    WHERE measure_group IS NOT NULL
    GROUP BY record_id, measure_group
    HAVING count(cleaned) > 0
) groups
JOIN raw_cells id USING (record_id)
WHERE id.source_table = 'raw_hospitals' AND id.column_name = 'facility_id'
