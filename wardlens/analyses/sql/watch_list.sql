-- uses: readmission_measures
SELECT facility_name, state, hospital_type, hospital_overall_rating,
       count_worse AS worse_readmission_measures
FROM readmission_measures
WHERE NOT emergency_services AND count_worse > 0
ORDER BY 5 DESC, 4 NULLS LAST, facility_id
LIMIT 25
