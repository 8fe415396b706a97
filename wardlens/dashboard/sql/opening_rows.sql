-- The rows that pass the dashboard's opening filters.
SELECT * FROM modeling_dataset WHERE risk_tier IN ('High', 'Medium', 'Low')
