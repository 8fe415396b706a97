SELECT hospital_type, measure_group, count(*) AS hospitals,
       count(*) FILTER (summary.facility_id IS NULL) AS no_row,
       count(*) FILTER (facility_measure_count = 0) AS zero_measures,
       count(summary.facility_id) - count(facility_measure_count) AS unknown_measures,
       count(*) FILTER (facility_measure_count <> 0) AS reporting,
       100 * (no_row + zero_measures) / hospitals AS pct_unreported
FROM (
    SELECT facility_id, hospital_type,
           unnest(['mortality', 'readmission', 'safety', 'patient_experience', 'timely_effective'])
               AS measure_group
    FROM dim_hospital
) LEFT JOIN fact_measure_summary summary USING (facility_id, measure_group)
GROUP BY hospital_type, measure_group
