WITH eff AS (
  SELECT date, page, status, body FROM listing_pages
  QUALIFY row_number() OVER (PARTITION BY date, page ORDER BY fetched_at DESC, status DESC, body DESC NULLS LAST) = 1
), ann AS (
  SELECT *, min(CASE WHEN status <> 200 THEN page END) OVER (PARTITION BY date) AS ff,
         CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
              THEN json_extract(body, '$.results[*]') END AS results
  FROM eff
), kept AS (SELECT * FROM ann WHERE status = 200 AND (ff IS NULL OR page < ff)),
el AS (SELECT date, page, generate_subscripts(results, 1) AS i, unnest(results) AS e FROM kept WHERE results IS NOT NULL),
flat AS (
  SELECT date, (row_number() OVER (PARTITION BY date ORDER BY page, i) - 1)::INT AS seq,
         CASE WHEN json_type(e, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(e, '$.id') AS BIGINT) END AS movie_id,
         CASE WHEN json_type(e, '$.title') = 'VARCHAR' THEN json_extract_string(e, '$.title') END AS title,
         CASE WHEN json_type(e, '$.vote_average') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(e, '$.vote_average') AS DOUBLE) END AS vote_average,
         CASE WHEN json_type(e, '$.vote_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(e, '$.vote_count') AS BIGINT) END AS vote_count,
         CASE WHEN json_type(e, '$.popularity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(e, '$.popularity') AS DOUBLE) END AS popularity,
         concat_ws(',', CASE WHEN NOT json_exists(e, '$.id') THEN 'id' END, CASE WHEN NOT json_exists(e, '$.title') THEN 'title' END, CASE WHEN NOT json_exists(e, '$.vote_average') THEN 'vote_average' END, CASE WHEN NOT json_exists(e, '$.vote_count') THEN 'vote_count' END, CASE WHEN NOT json_exists(e, '$.popularity') THEN 'popularity' END) AS missing
  FROM el
), failed AS (SELECT DISTINCT date FROM flat WHERE missing <> ''),
cand AS (
  SELECT date, row_number() OVER (ORDER BY date) AS n FROM (SELECT DISTINCT date FROM listing_pages)
  WHERE date NOT IN (SELECT date FROM listing_history WHERE date IS NOT NULL)
)
SELECT movie_id, title, vote_average, vote_count, popularity, date,
       ((SELECT coalesce(max(_load_id), 0) FROM listing_history) + cand.n)::BIGINT AS _load_id, seq AS _pos
FROM flat JOIN cand USING (date) WHERE date NOT IN (SELECT date FROM failed)
