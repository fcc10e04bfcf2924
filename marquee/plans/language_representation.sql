WITH fl AS (SELECT DISTINCT movie_id, original_language FROM detail_history WHERE movie_id IS NOT NULL), dl AS (
  SELECT movie_id, count(DISTINCT date) AS days_listed FROM listing_history
  WHERE movie_id IS NOT NULL AND date IS NOT NULL GROUP BY movie_id
),
considered AS (SELECT * FROM dl WHERE movie_id IN (SELECT movie_id FROM detail_history WHERE movie_id IS NOT NULL)),
tot AS (SELECT count(*) AS films, sum(days_listed) AS days FROM considered),
per AS (
  SELECT original_language, count(*) AS films, sum(days_listed) AS film_days
  FROM fl JOIN considered USING (movie_id) GROUP BY original_language
)
SELECT per.original_language, k.Language, per.films::BIGINT AS films, per.film_days::BIGINT AS film_days,
       per.films / (SELECT films FROM tot) AS film_share, per.film_days / (SELECT days FROM tot) AS day_share
FROM per LEFT JOIN language_codes k ON k.ISO_code = per.original_language
