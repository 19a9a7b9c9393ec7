-- Validated keyed requests: training labels with a positive finite target and test requests, minus keys in both splits.
WITH tr AS (SELECT DISTINCT stock_id, time_id, target FROM vol_targets),
te AS (SELECT DISTINCT stock_id, time_id FROM test_requests),
both_splits AS (SELECT stock_id, time_id FROM tr INTERSECT SELECT stock_id, time_id FROM te)
SELECT 'train' AS split, stock_id, time_id, CAST(stock_id AS VARCHAR) || '-' || CAST(time_id AS VARCHAR) AS row_id, target
FROM tr
WHERE target > 0 AND isfinite(target)
  AND NOT EXISTS (SELECT 1 FROM both_splits b WHERE b.stock_id = tr.stock_id AND b.time_id = tr.time_id)
UNION ALL
SELECT 'test', stock_id, time_id, CAST(stock_id AS VARCHAR) || '-' || CAST(time_id AS VARCHAR), NULL::DOUBLE
FROM te
WHERE NOT EXISTS (SELECT 1 FROM both_splits b WHERE b.stock_id = te.stock_id AND b.time_id = te.time_id)
