-- uses: raw_cells
SELECT source_table, snapshot_at, column_name, sum(copies)::BIGINT AS row_count,
       sum(if(raw_value IS NULL, copies, 0))::BIGINT AS null_values,
       sum(if(raw_value LIKE ' %' OR raw_value LIKE '% ', copies, 0))::BIGINT AS padded_values,
       sum(if(raw_value IS NOT NULL AND cleaned IS NULL, copies, 0))::BIGINT AS missing_words,
       count(DISTINCT cleaned) AS distinct_values, max(length(cleaned))::INT AS max_length
FROM raw_cells
GROUP BY source_table, snapshot_at, column_name
