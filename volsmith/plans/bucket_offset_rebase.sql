-- Book and trade seconds rebased by the book's first second of each stock-bucket.
WITH b AS (SELECT DISTINCT * FROM book_train),
t AS (SELECT DISTINCT * FROM trade_train),
o AS (SELECT stock_id, time_id, min(seconds_in_bucket) AS "offset" FROM b GROUP BY stock_id, time_id)
SELECT 'book' AS kind, b.stock_id, b.time_id, b.seconds_in_bucket, o."offset", b.seconds_in_bucket - o."offset" AS rebased_second
FROM b JOIN o USING (stock_id, time_id)
UNION ALL
SELECT 'trade', t.stock_id, t.time_id, t.seconds_in_bucket, o."offset", t.seconds_in_bucket - o."offset"
FROM t LEFT JOIN o USING (stock_id, time_id)
