-- Distinct non-null wap1 and wap2 values per stock-bucket.
WITH b AS (SELECT DISTINCT * FROM book_train)
SELECT stock_id, time_id,
  count(DISTINCT (bid_price1 * ask_size1 + ask_price1 * bid_size1) / NULLIF(bid_size1 + ask_size1, 0))::BIGINT AS wap1_count_unique,
  count(DISTINCT (bid_price2 * ask_size2 + ask_price2 * bid_size2) / NULLIF(bid_size2 + ask_size2, 0))::BIGINT AS wap2_count_unique
FROM b GROUP BY stock_id, time_id
