-- Final streamed totals per stock, bucket and 100-second window of distinct training prints.
WITH t AS (SELECT DISTINCT * FROM trade_train)
SELECT stock_id, time_id, CAST(floor(seconds_in_bucket / 100) AS INTEGER) AS window,
  count(*)::BIGINT AS prints, sum(size)::BIGINT AS size_sum, sum(order_count)::BIGINT AS order_count_sum
FROM t WHERE seconds_in_bucket BETWEEN 0 AND 599
GROUP BY stock_id, time_id, CAST(floor(seconds_in_bucket / 100) AS INTEGER)
