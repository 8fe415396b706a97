-- uses: worse_by_state, readmissions_by_ownership, readmissions_by_rating, watch_list
-- uses: unreported_hospitals, highest_risk_hospitals, risk_by_condition, state_risk_exposure
-- uses: risk_tiers
SELECT 'worse_by_state' AS analysis, 1 AS analysis_no, count(*) AS result_rows FROM worse_by_state
UNION ALL SELECT 'readmissions_by_ownership', 2, count(*) FROM readmissions_by_ownership
UNION ALL SELECT 'readmissions_by_rating', 3, count(*) FROM readmissions_by_rating
UNION ALL SELECT 'watch_list', 4, count(*) FROM watch_list
UNION ALL SELECT 'unreported_hospitals', 5, count(*) FROM unreported_hospitals
UNION ALL SELECT 'highest_risk_hospitals', 6, count(*) FROM highest_risk_hospitals
UNION ALL SELECT 'risk_by_condition', 7, count(*) FROM risk_by_condition
UNION ALL SELECT 'state_risk_exposure', 8, count(*) FROM state_risk_exposure
UNION ALL SELECT 'risk_tiers', 9, count(*) FROM risk_tiers
