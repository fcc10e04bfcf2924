WITH fc AS (
  SELECT DISTINCT movie_id, code AS country_code
  FROM (SELECT movie_id, unnest(origin_countries) AS code FROM detail_history WHERE movie_id IS NOT NULL)
  WHERE code IS NOT NULL
), dl AS (
  SELECT movie_id, count(DISTINCT date) AS days_listed FROM listing_history
  WHERE movie_id IS NOT NULL AND date IS NOT NULL GROUP BY movie_id
),
considered AS (SELECT * FROM dl WHERE movie_id IN (SELECT movie_id FROM detail_history WHERE movie_id IS NOT NULL)),
tot AS (SELECT count(*) AS films, sum(days_listed) AS days FROM considered),
per AS (
  SELECT country_code, count(*) AS films, sum(days_listed) AS film_days
  FROM fc JOIN considered USING (movie_id) GROUP BY country_code
),
names AS (SELECT iso2, min(country_common) AS country_common FROM country_codes GROUP BY iso2)
SELECT per.country_code, names.country_common, per.films::BIGINT AS films, per.film_days::BIGINT AS film_days,
       per.films / (SELECT films FROM tot) AS film_share, per.film_days / (SELECT days FROM tot) AS day_share
FROM per LEFT JOIN names ON names.iso2 = per.country_code
