-- A row per raw record and text column: the text as delivered, cleaned and converted, and the
-- column's rules. "copies" is how often the record was delivered.
WITH cells AS (
    SELECT 'raw_hospitals' AS source_table, *
    FROM (SELECT *, count(*) AS copies FROM raw_hospitals GROUP BY ALL)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        COLUMNS(* EXCLUDE (record_id, snapshot_at, received_at, copies))))
    UNION ALL
    SELECT 'raw_readmissions', *
    FROM (SELECT *, count(*) AS copies FROM raw_readmissions GROUP BY ALL)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        COLUMNS(* EXCLUDE (record_id, snapshot_at, received_at, copies))))
), ruled AS (
    SELECT *,
           CASE WHEN trim(raw_value, ' ') NOT IN ('', 'N/A', 'Not Available', 'Suppressed')
                THEN trim(raw_value, ' ') END AS cleaned,
           CASE WHEN column_name = 'emergency_services' THEN 'boolean'
                WHEN regexp_matches(column_name, '_rating$|_count($|_)') THEN 'smallint'
                WHEN regexp_matches(column_name, '^number_of') THEN 'int'
                WHEN regexp_matches(column_name, '_(ratio|rate)$') THEN 'decimal'
                WHEN regexp_matches(column_name, '_date$') THEN 'date'
                ELSE 'text' END AS kind,
           CASE WHEN column_name = 'state' THEN 2
                WHEN column_name IN ('facility_id', 'zip_code',
                    'meets_criteria_for_birthing_friendly_designation') THEN 10
                WHEN column_name = 'telephone_number' THEN 20
                WHEN column_name IN ('citytown', 'countyparish', 'hospital_type',
                    'hospital_ownership', 'measure_name') THEN 100 END AS max_length,
           column_name IN ('facility_id', 'measure_name', 'start_date')
               OR (column_name = 'facility_name' AND source_table = 'raw_hospitals') AS required,
           nullif(regexp_extract(column_name,
               '^(mortality|readmission|safety|patient_experience|timely_effective)_', 1), '')
               AS measure_group,
           CASE WHEN kind IN ('smallint', 'int') THEN regexp_full_match(cleaned, '-?\d+(\.0+)?')
                ELSE kind = 'decimal' AND regexp_full_match(cleaned, '-?\d+(\.\d+)?') END
               AS is_number
    FROM cells
)
SELECT *,
       CASE WHEN kind = 'text' THEN cleaned
            WHEN kind = 'boolean' AND lower(cleaned) IN ('yes', 'no')
                THEN (lower(cleaned) = 'yes')::VARCHAR
            WHEN kind = 'smallint' AND is_number
                THEN try_cast(split_part(cleaned, '.', 1) AS SMALLINT)::VARCHAR
            WHEN kind = 'int' AND is_number
                THEN try_cast(split_part(cleaned, '.', 1) AS INT)::VARCHAR
            WHEN kind = 'decimal' AND is_number AND abs(try_cast(cleaned AS DECIMAL(18, 4))) < 100
                THEN try_cast(cleaned AS DECIMAL(18, 4))::VARCHAR
            WHEN kind = 'date' AND regexp_full_match(cleaned, '\d\d/\d\d/\d{4}')
                AND NOT ends_with(cleaned, '0000')
                THEN try_strptime(cleaned, '%m/%d/%Y')::DATE::VARCHAR END AS converted,
       if(cleaned IS NULL, required,
          converted IS NULL OR coalesce(length(cleaned) > max_length, false)) AS is_faulty
FROM ruled
