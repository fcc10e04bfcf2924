WITH r AS (
  SELECT row_number() OVER () AS rid, regexp_matches(CASE WHEN homepage IS NULL OR homepage = '' THEN 'unknown' ELSE homepage END, '(?i)netflix|tv.apple|primevideo|disneyplus|hbo|paramountplus|mubi|amazon') AS flag, genres
  FROM detail_history WHERE movie_id IS NOT NULL
), g AS (
  SELECT DISTINCT rid, flag, e.id AS genre_id FROM (SELECT rid, flag, unnest(genres) AS e FROM r)
  WHERE e IS NOT NULL AND e.id IS NOT NULL
)
SELECT genre_id, count(*)::BIGINT AS films, count(*) FILTER (WHERE flag)::BIGINT AS on_platform,
       count(*) FILTER (WHERE flag) / count(*) AS share
FROM g GROUP BY genre_id
