-- The rows that have all six features and the label.
SELECT *
FROM modeling_dataset
WHERE COLUMNS(['hospital_ownership', 'hospital_type', 'emergency_services',
               'hospital_overall_rating', 'total_discharges', 'conditions_reported',
               'risk_tier']) IS NOT NULL
