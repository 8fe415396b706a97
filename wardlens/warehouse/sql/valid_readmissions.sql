-- uses: raw_cells
-- The raw readmission records that fit the detail table, typed.
SELECT record_id, snapshot_at, v['facility_id'] AS facility_id, v['measure_name'] AS measure_name,
       v['state'] AS state,
       v['excess_readmission_ratio']::DECIMAL(6, 4) AS excess_readmission_ratio,
       v['predicted_readmission_rate']::DECIMAL(6, 4) AS predicted_readmission_rate,
       v['expected_readmission_rate']::DECIMAL(6, 4) AS expected_readmission_rate,
       v['number_of_discharges']::INT AS number_of_discharges,
       v['number_of_readmissions']::INT AS number_of_readmissions,
       v['start_date']::DATE AS start_date, v['end_date']::DATE AS end_date,
       v['footnote'] AS footnote
FROM (
    SELECT record_id, snapshot_at, map_from_entries(list((column_name, converted))) AS v
    FROM raw_cells
    WHERE source_table = 'raw_readmissions'
    GROUP BY record_id, snapshot_at
    HAVING NOT bool_or(is_faulty)
)
