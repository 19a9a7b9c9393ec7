-- Traded amount and log price return since the previous print.
WITH t AS (SELECT DISTINCT * FROM trade_train)
SELECT stock_id, time_id, seconds_in_bucket, price * size AS amount,
  CASE WHEN price > 0 THEN ln(price) END
  - lag(CASE WHEN price > 0 THEN ln(price) END) OVER (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket) AS log_return
FROM t
