-- uses: opening_rows
SELECT line_no,
       row_number() OVER (ORDER BY conditions_over_expected DESC NULLS LAST, line_no) AS position,
       facility_name, state, hospital_ownership, hospital_type, hospital_overall_rating,
       conditions_reported, conditions_over_expected, risk_tier
FROM opening_rows
ORDER BY position
