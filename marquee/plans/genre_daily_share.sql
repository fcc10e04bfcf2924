WITH fg AS (
  SELECT DISTINCT movie_id, g.id AS genre_id
  FROM (SELECT movie_id, unnest(genres) AS g FROM detail_history WHERE movie_id IS NOT NULL)
  WHERE g IS NOT NULL AND g.id IS NOT NULL
), fd AS (
  SELECT DISTINCT movie_id, date FROM listing_history WHERE movie_id IS NOT NULL AND date IS NOT NULL
), listed AS (SELECT date, count(*) AS listed FROM fd GROUP BY date)
SELECT fd.date, fg.genre_id, count(*)::BIGINT AS films, count(*) / any_value(listed.listed) AS share
FROM fd JOIN fg USING (movie_id) JOIN listed USING (date) GROUP BY fd.date, fg.genre_id
