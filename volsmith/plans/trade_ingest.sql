-- Distinct trade rows of both splits that pass the print rules.
WITH d AS (SELECT DISTINCT * FROM (SELECT * FROM trade_train UNION ALL SELECT * FROM trade_test))
SELECT * FROM d WHERE seconds_in_bucket BETWEEN 0 AND 599 AND price > 0 AND size > 0
