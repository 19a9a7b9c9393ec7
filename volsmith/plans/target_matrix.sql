-- One vector of targets per bucket across all labelled stocks, gaps filled with the stock's mean target.
WITH t AS (SELECT DISTINCT stock_id, time_id, target FROM vol_targets),
s AS (SELECT stock_id, avg(target) AS m FROM t GROUP BY stock_id),
u AS (SELECT DISTINCT time_id FROM t),
g AS (
  SELECT u.time_id, s.stock_id, coalesce(t.target, s.m) AS v
  FROM u CROSS JOIN s LEFT JOIN t ON t.time_id = u.time_id AND t.stock_id = s.stock_id
)
SELECT time_id, list(stock_id ORDER BY stock_id)::INTEGER[] AS stock_ids, list(v ORDER BY stock_id) AS targets
FROM g GROUP BY time_id
