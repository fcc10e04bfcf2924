SELECT regexp_matches(CASE WHEN homepage IS NULL OR homepage = '' THEN 'unknown' ELSE homepage END, '(?i)netflix|tv.apple|primevideo|disneyplus|hbo|paramountplus|mubi|amazon') AS available_on_platform, count(*)::BIGINT AS count
FROM detail_history WHERE movie_id IS NOT NULL GROUP BY 1
