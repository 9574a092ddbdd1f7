WITH b AS (SELECT min(rowtime) AS lo, max(rowtime) AS hi FROM rate_history),
a AS (SELECT to_timestamp((epoch_us(lo) + (epoch_us(hi) - epoch_us(lo)) // 2) // 1000000) AS at FROM b),
c AS (SELECT currency, max(rowtime) AS t FROM rate_history, a WHERE rowtime <= a.at GROUP BY currency)
SELECT r.currency, r.rowtime AT TIME ZONE 'UTC' AS rowtime, r.rate
FROM rate_history r JOIN c ON r.currency = c.currency AND r.rowtime = c.t
