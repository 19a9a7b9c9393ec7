-- Size-weighted spreads of each stock-bucket's prints against the latest snapshot at or before them.
WITH b AS (
  SELECT DISTINCT stock_id, time_id, seconds_in_bucket, (bid_price1 + ask_price1) / 2 AS mid, ask_price1 - bid_price1 AS spread FROM book_train
), t AS (SELECT DISTINCT * FROM trade_train),
m AS (
  SELECT t.*, b.mid, b.spread FROM t ASOF LEFT JOIN b
    ON t.stock_id = b.stock_id AND t.time_id = b.time_id AND t.seconds_in_bucket >= b.seconds_in_bucket
)
SELECT stock_id, time_id, count(*) AS prints, count(*) FILTER (mid > 0) AS quoted_prints,
  sum(2 * abs(price - mid) / mid * size) FILTER (mid > 0) / nullif(sum(size) FILTER (mid > 0 AND price IS NOT NULL), 0) AS effective_spread,
  sum(spread / mid * size) FILTER (mid > 0) / nullif(sum(size) FILTER (mid > 0), 0) AS quoted_spread
FROM m GROUP BY stock_id, time_id
