WITH f AS (
  SELECT file_name,
         CASE WHEN TRY_CAST(regexp_extract(file_name, '^[^_]*_([^_.]*)', 1) AS BIGINT) IS NULL THEN 'no_id'
              WHEN NOT coalesce(json_valid(body), false) THEN 'not_json'
              WHEN json_type(body) <> 'OBJECT' THEN 'not_object' END AS reason
  FROM detail_docs WHERE ends_with(file_name, '.json')
)
SELECT file_name, reason FROM f WHERE reason IS NOT NULL
