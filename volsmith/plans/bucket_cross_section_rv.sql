-- Per bucket: statistics of realized volatility across its stocks.
WITH b AS (SELECT DISTINCT * FROM book_train),
w AS (SELECT *, (bid_price1 * ask_size1 + ask_price1 * bid_size1) / NULLIF(bid_size1 + ask_size1, 0) AS wap1 FROM b),
r AS (
  SELECT *, CASE WHEN wap1 > 0 THEN ln(wap1) END
            - lag(CASE WHEN wap1 > 0 THEN ln(wap1) END) OVER (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket) AS r
  FROM w
),
v AS (SELECT stock_id, time_id, sqrt(coalesce(sum(r * r), 0)) AS rv FROM r GROUP BY stock_id, time_id)
SELECT time_id, count(*)::BIGINT AS stocks, avg(rv) AS rv_mean, stddev_samp(rv) AS rv_std, min(rv) AS rv_min, max(rv) AS rv_max
FROM v GROUP BY time_id
