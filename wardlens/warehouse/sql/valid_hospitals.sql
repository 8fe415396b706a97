-- uses: raw_cells
-- The raw hospital records that fit the hospital table, typed.
SELECT record_id, snapshot_at, v['facility_id'] AS facility_id, v['facility_name'] AS facility_name,
       v['address'] AS address, v['citytown'] AS citytown, v['countyparish'] AS countyparish,
       v['state'] AS state, v['zip_code'] AS zip_code, v['telephone_number'] AS telephone_number,
       v['hospital_type'] AS hospital_type, v['hospital_ownership'] AS hospital_ownership,
       v['emergency_services']::BOOLEAN AS emergency_services,
       v['hospital_overall_rating']::SMALLINT AS hospital_overall_rating,
       v['hospital_overall_rating_footnote'] AS hospital_overall_rating_footnote,
       v['meets_criteria_for_birthing_friendly_designation']
           AS meets_criteria_for_birthing_friendly_designation
FROM (
    SELECT record_id, snapshot_at, map_from_entries(list((column_name, converted))) AS v
    FROM raw_cells
    WHERE source_table = 'raw_hospitals' AND measure_group IS NULL
    GROUP BY record_id, snapshot_at
    HAVING NOT bool_or(is_faulty)
)
