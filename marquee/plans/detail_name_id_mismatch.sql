WITH f AS (
  SELECT file_name, TRY_CAST(regexp_extract(file_name, '^[^_]*_([^_.]*)', 1) AS BIGINT) AS file_id, body FROM detail_docs WHERE ends_with(file_name, '.json')
), ok AS (
  SELECT file_name, file_id, CASE WHEN json_type(body, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.id') AS BIGINT) END AS payload_id
  FROM f WHERE file_id IS NOT NULL AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
)
SELECT file_name, file_id, payload_id FROM ok WHERE payload_id IS NULL OR payload_id <> file_id
