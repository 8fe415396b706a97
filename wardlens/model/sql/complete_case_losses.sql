-- uses: complete_rows
SELECT hospital_type, count(*) AS total_rows,
       count(*) FILTER (line_no IN (SELECT line_no FROM complete_rows)) AS complete_rows,
       count(*) - count(hospital_ownership) AS no_ownership,
       count(*) - count(emergency_services) AS no_emergency_flag,
       count(*) - count(hospital_overall_rating) AS no_rating,
       count(*) - count(total_discharges) AS no_discharges,
       count(*) - count(conditions_reported) AS no_conditions,
       count(*) - count(risk_tier) AS no_label
FROM modeling_dataset
GROUP BY hospital_type
