-- uses: response_pages
SELECT response_id, shape, len(records) AS records,
       len(list_distinct(flatten([json_keys(record) FOR record IN response_pages.records])))
           AS distinct_keys
FROM response_pages
