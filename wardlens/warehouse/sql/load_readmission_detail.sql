-- uses: newest_readmissions
SELECT * FROM newest_readmissions SEMI JOIN dim_hospital USING (facility_id)
