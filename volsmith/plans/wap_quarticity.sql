-- Realized quad-power quarticity of wap1 levels per stock-bucket.
WITH b AS (SELECT DISTINCT * FROM book_train),
w AS (SELECT *, (bid_price1 * ask_size1 + ask_price1 * bid_size1) / NULLIF(bid_size1 + ask_size1, 0) AS wap1 FROM b),
p AS (
  SELECT *, wap1 * lag(wap1, 1) OVER o * lag(wap1, 2) OVER o * lag(wap1, 3) OVER o AS q
  FROM w WINDOW o AS (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket)
)
SELECT stock_id, time_id, count(*)::BIGINT AS n,
  CASE WHEN count(*) >= 4 AND count(wap1) = count(*) THEN count(*) * pi() * pi() / 4 * sum(q) END AS rqq
FROM p GROUP BY stock_id, time_id
