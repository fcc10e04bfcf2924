SELECT count(*)::BIGINT AS total_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM listing_history))::BIGINT AS distinct_rows,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM listing_history)))::BIGINT AS duplicate_rows
FROM listing_history
