-- Per-snapshot weighted prices, spreads and volumes of distinct book rows.
WITH b AS (SELECT DISTINCT * FROM book_train),
w AS (
  SELECT *,
    (bid_price1 * ask_size1 + ask_price1 * bid_size1) / NULLIF(bid_size1 + ask_size1, 0) AS wap1,
    (bid_price2 * ask_size2 + ask_price2 * bid_size2) / NULLIF(bid_size2 + ask_size2, 0) AS wap2
  FROM b
)
SELECT stock_id, time_id, seconds_in_bucket, wap1, wap2, abs(wap1 - wap2) AS wap_balance,
  (ask_price1 - bid_price1) / NULLIF((ask_price1 + bid_price1) / 2, 0) AS price_spread,
  (ask_price2 - bid_price2) / NULLIF((ask_price2 + bid_price2) / 2, 0) AS price_spread2,
  bid_price1 - bid_price2 AS bid_spread, ask_price1 - ask_price2 AS ask_spread,
  abs((bid_price1 - bid_price2) - (ask_price1 - ask_price2)) AS bid_ask_spread,
  (bid_size1 + ask_size1 + bid_size2 + ask_size2)::BIGINT AS total_volume,
  abs(ask_size1 + ask_size2 - bid_size1 - bid_size2)::BIGINT AS volume_imbalance
FROM w
