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
), edges AS (SELECT quantile_cont(vote_average, [0.25, 0.5, 0.75]) AS q FROM clean),
silver AS (
  SELECT movie_id, title, vote_average, vote_count, popularity, CASE WHEN vote_average <= q[1] THEN 'Mala' WHEN vote_average <= q[2] THEN 'Regular'
            WHEN vote_average <= q[3] THEN 'Buena' ELSE 'Excelente' END AS rating_category, date
  FROM clean, edges
)
SELECT * FROM silver
