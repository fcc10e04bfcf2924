WITH kept AS (
  SELECT * FROM listing_history WHERE movie_id IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id, date ORDER BY _load_id, _pos) = 1
), clean AS (
  SELECT movie_id, date, coalesce(title, 'Sin título') AS title,
         CASE WHEN vote_average IS NULL OR isnan(vote_average) THEN 0.0 ELSE vote_average END AS vote_average,
         coalesce(vote_count, 0)::INT AS vote_count, CASE WHEN popularity IS NULL OR isnan(popularity) THEN 0.0 ELSE popularity END AS popularity
  FROM kept
), edges AS (SELECT quantile_cont(vote_average, [0.25, 0.5, 0.75]) AS q FROM clean),
latest AS (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY date DESC) = 1),
days AS (SELECT date, row_number() OVER (ORDER BY date) AS n FROM (SELECT DISTINCT date FROM listing_history WHERE date IS NOT NULL)),
islands AS (SELECT movie_id, date, n - row_number() OVER (PARTITION BY movie_id ORDER BY n) AS island FROM kept JOIN days USING (date)),
time AS (
  SELECT movie_id, min(date) AS first_date, max(date) AS last_date, count(*) AS days_listed, count(DISTINCT island) AS runs FROM islands GROUP BY 1
), d AS (SELECT * FROM detail_history WHERE movie_id IS NOT NULL),
facts AS (
  SELECT movie_id, max(coalesce(runtime, 0)) AS runtime, max(coalesce(budget, 0)) AS budget, coalesce(max(original_language), 'unknown') AS original_language,
         bool_or(coalesce(regexp_matches(homepage, 'netflix|tv.apple|primevideo|disneyplus|hbo|paramountplus|mubi|amazon', 'i'), false)) AS available_on_platform
  FROM d GROUP BY 1
), genres AS (
  SELECT movie_id, list_sort(list(DISTINCT g.id)) AS genre_ids FROM (SELECT movie_id, unnest(genres) AS g FROM d) WHERE g.id IS NOT NULL GROUP BY 1
), names AS (SELECT iso2, min(country_common) AS country_common FROM country_codes GROUP BY 1),
countries AS (
  SELECT movie_id, list_sort(list(DISTINCT country_common)) AS countries
  FROM (SELECT movie_id, unnest(origin_countries) AS iso2 FROM d) JOIN names USING (iso2) WHERE country_common IS NOT NULL GROUP BY 1
)
SELECT movie_id, title, vote_average, vote_count, popularity,
       CASE WHEN vote_average <= q[1] THEN 'Mala' WHEN vote_average <= q[2] THEN 'Regular' WHEN vote_average <= q[3] THEN 'Buena' ELSE 'Excelente' END AS rating_category,
       first_date, last_date, days_listed::INT AS days_listed, runs::INT AS runs, runtime::INT AS runtime, budget, original_language, k.Language AS language,
       coalesce(genre_ids, []) AS genre_ids, coalesce(countries, []) AS countries, available_on_platform
FROM latest JOIN time USING (movie_id) CROSS JOIN edges LEFT JOIN facts USING (movie_id) LEFT JOIN genres USING (movie_id)
LEFT JOIN countries USING (movie_id) LEFT JOIN language_codes k ON k.ISO_code = original_language
