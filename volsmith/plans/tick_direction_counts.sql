-- Up and down moves of wap1 between consecutive distinct snapshots.
WITH b AS (SELECT DISTINCT * FROM book_train),
w AS (SELECT *, (bid_price1 * ask_size1 + ask_price1 * bid_size1) / NULLIF(bid_size1 + ask_size1, 0) AS wap1 FROM b),
d AS (SELECT *, wap1 - lag(wap1) OVER (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket) AS d FROM w)
SELECT stock_id, time_id, count(*) FILTER (WHERE d > 0)::BIGINT AS up_ticks, count(*) FILTER (WHERE d < 0)::BIGINT AS down_ticks
FROM d GROUP BY stock_id, time_id
