-- Size-weighted percentage price changes between consecutive prints.
WITH t AS (SELECT DISTINCT * FROM trade_train),
l AS (SELECT *, lag(price) OVER (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket) AS p0 FROM t)
SELECT stock_id, time_id, coalesce(sum((price - p0) / NULLIF(price, 0) * 100 * size), 0) AS tendency
FROM l GROUP BY stock_id, time_id
