-- uses: opening_rows
SELECT facility_name, line_no, facility_id, state, hospital_ownership, hospital_type,
       hospital_overall_rating, conditions_reported, conditions_over_expected
FROM opening_rows
WHERE facility_name IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY facility_name)
