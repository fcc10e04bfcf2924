SELECT min(date) AS min_date, max(date) AS max_date, count(DISTINCT date)::BIGINT AS days FROM listing_history
