-- uses: load_dim_hospital
WITH changed AS (
    SELECT * EXCLUDE (loaded_at) FROM load_dim_hospital
    EXCEPT SELECT * EXCLUDE (loaded_at) FROM dim_hospital
)
SELECT changed.*, TIMESTAMP '2027-01-01' AS loaded_at,
       if(stored.facility_id IS NULL, 'inserted', 'updated') AS action
FROM changed LEFT JOIN dim_hospital stored USING (facility_id)
UNION ALL
SELECT *, 'unchanged' FROM dim_hospital ANTI JOIN changed USING (facility_id)
