WITH kept AS (
  SELECT * FROM listing_history
  WHERE movie_id IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id, date ORDER BY _load_id, _pos) = 1
), clean AS (
  SELECT movie_id, coalesce(title, 'Sin título') AS title,
         CASE WHEN vote_average IS NULL OR isnan(vote_average) THEN 0.0 ELSE vote_average END AS vote_average,
         CAST(coalesce(vote_count, 0) AS INTEGER) AS vote_count,
         CASE WHEN popularity IS NULL OR isnan(popularity) THEN 0.0 ELSE popularity END AS popularity,
         date
  FROM kept
)
SELECT date, count(*)::BIGINT AS n, quantile_cont(vote_average, 0.25) AS q1,
       quantile_cont(vote_average, 0.5) AS q2, quantile_cont(vote_average, 0.75) AS q3
FROM clean GROUP BY date
