-- Each hospital with its summary row of the readmission group.
SELECT *
FROM fact_measure_summary JOIN dim_hospital USING (facility_id)
WHERE measure_group = 'readmission'
