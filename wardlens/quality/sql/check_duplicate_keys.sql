-- uses: raw_cells
SELECT source_table, snapshot_at, v['facility_id'] AS facility_id,
       v['measure_name'] AS measure_name, v['start_date']::DATE AS start_date, count(*) AS records,
       min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM (
    SELECT source_table, snapshot_at, record_id,
           map_from_entries(list((column_name, converted))) AS v
    FROM raw_cells
    WHERE column_name IN ('facility_id', 'measure_name', 'start_date')
    GROUP BY source_table, snapshot_at, record_id
    HAVING count(converted) = count(*)
)
GROUP BY ALL
HAVING count(*) > 1
