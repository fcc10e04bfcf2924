SELECT original_language, count(DISTINCT movie_id)::BIGINT AS films FROM detail_history
WHERE movie_id IS NOT NULL AND original_language IS NOT NULL
  AND original_language NOT IN (SELECT ISO_code FROM language_codes) GROUP BY original_language
