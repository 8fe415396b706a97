-- uses: selected_rows, selection_drilldown
SELECT selection_id, line_no,
       row_number() OVER (PARTITION BY selection_id
                          ORDER BY conditions_over_expected DESC NULLS LAST, line_no) AS position,
       facility_name, state, hospital_ownership, hospital_type, hospital_overall_rating,
       conditions_reported, conditions_over_expected, risk_tier,
       CASE WHEN facility_name IS NOT NULL THEN dense_rank() OVER (
           PARTITION BY selection_id ORDER BY facility_name NULLS LAST) END AS name_position,
       line_no IS NOT DISTINCT FROM shown_line AS looked_up
FROM selected_rows
JOIN (SELECT selection_id, line_no AS shown_line FROM selection_drilldown) USING (selection_id)
