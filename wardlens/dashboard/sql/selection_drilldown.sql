-- uses: selected_rows
SELECT selection_id, coalesce(names, 0) AS name_options, shown.facility_name AS shown_name, line_no,
       facility_id, state, conditions_reported, conditions_over_expected
FROM dashboard_selections LEFT JOIN (
    SELECT *, count(DISTINCT facility_name) OVER (PARTITION BY selection_id) AS names
    FROM selected_rows
    WHERE facility_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY selection_id
        ORDER BY facility_name IS DISTINCT FROM chosen_name, facility_name, line_no) = 1
) shown USING (selection_id)
