-- uses: readmission_measures
SELECT (SELECT count(*) FROM dim_hospital) - count(*) AS hospitals_with_no_readmission_data
FROM readmission_measures
WHERE facility_measure_count IS DISTINCT FROM 0
