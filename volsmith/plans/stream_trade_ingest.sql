-- Final streamed trades: distinct training rows that pass the print rules.
WITH d AS (SELECT DISTINCT * FROM trade_train)
SELECT * FROM d WHERE seconds_in_bucket BETWEEN 0 AND 599 AND price > 0 AND size > 0
