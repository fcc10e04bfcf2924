WITH f AS (
  SELECT file_name, TRY_CAST(regexp_extract(file_name, '^[^_]*_([^_.]*)', 1) AS BIGINT) AS file_id, body FROM detail_docs WHERE ends_with(file_name, '.json')
), ok AS (
  SELECT * FROM f
  WHERE file_id IS NOT NULL AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
    AND file_id NOT IN (SELECT movie_id FROM detail_history WHERE movie_id IS NOT NULL)
), p AS (
  SELECT CASE WHEN json_type(body, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.id') AS BIGINT) END AS movie_id,
         CASE WHEN json_type(body, '$.title') = 'VARCHAR' THEN json_extract_string(body, '$.title') END AS title,
         CASE WHEN json_type(body, '$.runtime') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.runtime') AS BIGINT) END AS runtime,
         CASE WHEN json_type(body, '$.budget') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.budget') AS BIGINT) END AS budget,
         CASE WHEN json_type(body, '$.genres') = 'ARRAY' THEN [CASE WHEN json_type(x) = 'OBJECT' THEN {'id': CASE WHEN json_type(x, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(x, '$.id') AS BIGINT) END, 'name': CASE WHEN json_type(x, '$.name') = 'VARCHAR' THEN json_extract_string(x, '$.name') END} END for x in json_extract(body, '$.genres[*]')] ELSE []::STRUCT(id BIGINT, name VARCHAR)[] END AS genres,
         CASE WHEN json_type(body, '$.imdb_id') = 'VARCHAR' THEN json_extract_string(body, '$.imdb_id') END AS imdb_id,
         CASE WHEN json_type(body, '$.homepage') = 'VARCHAR' THEN json_extract_string(body, '$.homepage') END AS homepage,
         CASE WHEN json_type(body, '$.origin_country') = 'ARRAY' THEN [CASE WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$') END for x in json_extract(body, '$.origin_country[*]')] ELSE []::VARCHAR[] END AS origin_countries,
         CASE WHEN json_type(body, '$.original_language') = 'VARCHAR' THEN json_extract_string(body, '$.original_language') END AS original_language,
         CASE WHEN json_type(body, '$.production_companies') = 'ARRAY' THEN [CASE WHEN json_type(x) = 'OBJECT' THEN {'id': CASE WHEN json_type(x, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(x, '$.id') AS BIGINT) END, 'name': CASE WHEN json_type(x, '$.name') = 'VARCHAR' THEN json_extract_string(x, '$.name') END} END for x in json_extract(body, '$.production_companies[*]')] ELSE []::STRUCT(id BIGINT, name VARCHAR)[] END AS production_companies,
         CASE WHEN json_type(body, '$.release_date') = 'VARCHAR' THEN json_extract_string(body, '$.release_date') END AS release_date
  FROM ok
)
SELECT * FROM p
WHERE NOT EXISTS (SELECT 1 FROM detail_history h WHERE h.movie_id IS NOT DISTINCT FROM p.movie_id)
