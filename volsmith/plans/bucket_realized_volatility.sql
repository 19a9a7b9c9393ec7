-- Realized volatility of wap1 log returns per stock-bucket, over distinct book rows.
WITH b AS (SELECT DISTINCT * FROM book_train),
w AS (
  SELECT *, (bid_price1 * ask_size1 + ask_price1 * bid_size1) / NULLIF(bid_size1 + ask_size1, 0) AS wap1 FROM b
),
r AS (
  SELECT *, CASE WHEN wap1 > 0 THEN ln(wap1) END
            - lag(CASE WHEN wap1 > 0 THEN ln(wap1) END) OVER (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket) AS r
  FROM w
)
SELECT stock_id, time_id, sqrt(coalesce(sum(r * r), 0)) AS rv, count(*)::BIGINT AS ticks
FROM r GROUP BY stock_id, time_id
