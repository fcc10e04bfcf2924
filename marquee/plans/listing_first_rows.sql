SELECT * FROM listing_history ORDER BY _load_id, _pos LIMIT 5
