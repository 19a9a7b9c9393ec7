-- Labelled stocks crossed with book buckets, with data flags.
WITH s AS (SELECT DISTINCT stock_id FROM vol_targets),
u AS (SELECT DISTINCT time_id FROM book_train),
bk AS (SELECT DISTINCT stock_id, time_id FROM book_train),
tk AS (SELECT DISTINCT stock_id, time_id FROM trade_train),
lk AS (SELECT DISTINCT stock_id, time_id FROM vol_targets)
SELECT s.stock_id, u.time_id,
  EXISTS (SELECT 1 FROM bk WHERE bk.stock_id = s.stock_id AND bk.time_id = u.time_id) AS has_book,
  EXISTS (SELECT 1 FROM tk WHERE tk.stock_id = s.stock_id AND tk.time_id = u.time_id) AS has_trade,
  EXISTS (SELECT 1 FROM lk WHERE lk.stock_id = s.stock_id AND lk.time_id = u.time_id) AS has_target
FROM s CROSS JOIN u
