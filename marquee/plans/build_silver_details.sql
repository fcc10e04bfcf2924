SELECT movie_id, coalesce(title, 'Sin título') AS title, CAST(coalesce(runtime, 0) AS INTEGER) AS runtime,
  coalesce(budget, 0) AS budget, coalesce(imdb_id, 'unknown') AS imdb_id, CASE WHEN homepage IS NULL OR homepage = '' THEN 'unknown' ELSE homepage END AS homepage,
  coalesce(original_language, 'unknown') AS original_language,
  CAST(try_strptime(coalesce(release_date, '1900-01-01'), '%Y-%m-%d') AS TIMESTAMP) AS release_date,
  [g.id for g in genres if g IS NOT NULL] AS genre_ids,
  '[' || array_to_string([CASE WHEN c IS NULL THEN 'None' ELSE '''' || c || '''' END for c in origin_countries], ' ') || ']' AS origin_countries,
  regexp_matches(CASE WHEN homepage IS NULL OR homepage = '' THEN 'unknown' ELSE homepage END, '(?i)netflix|tv.apple|primevideo|disneyplus|hbo|paramountplus|mubi|amazon') AS available_on_platform
FROM detail_history
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM id_ledger)
