-- uses: valid_hospitals
WITH calendar AS (
    SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS step
    FROM (SELECT DISTINCT snapshot_at FROM raw_hospitals)
), versions AS (
    SELECT step, facility_id, column_name, converted
    FROM (SELECT facility_id, max(record_id) AS record_id FROM valid_hospitals
          GROUP BY facility_id, snapshot_at)
    JOIN raw_cells USING (record_id) JOIN calendar USING (snapshot_at)
    WHERE source_table = 'raw_hospitals' AND measure_group IS NULL
), differences AS (
    SELECT step, facility_id, column_name,
           CASE WHEN earlier.step IS NULL THEN 'added' WHEN later.step IS NULL THEN 'removed'
                WHEN earlier.converted IS DISTINCT FROM later.converted THEN 'changed' END AS change
    FROM versions later
    FULL JOIN (SELECT * REPLACE (step + 1 AS step) FROM versions) earlier
        USING (step, facility_id, column_name)
)
SELECT snapshot_at, facility_id, change,
       string_agg(column_name, ',' ORDER BY column_name) FILTER (change = 'changed')
           AS changed_columns
FROM differences JOIN calendar USING (step)
WHERE change IS NOT NULL AND step > 1
GROUP BY snapshot_at, facility_id, change
