-- uses: selected_rows
SELECT selection_id, count(line_no) AS hospitals_shown,
       count(*) FILTER (risk_tier = 'High') AS high_risk,
       100 * (high_risk / nullif(hospitals_shown, 0)) AS pct_high_risk,
       count(DISTINCT state) AS states_covered, format('{:,}', hospitals_shown) AS shown_label,
       format('{:,}', high_risk) AS high_risk_label,
       coalesce(printf('%.1f%%', pct_high_risk), chr(8212)) AS pct_label
FROM dashboard_selections LEFT JOIN selected_rows USING (selection_id)
GROUP BY selection_id
