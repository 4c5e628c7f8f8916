WITH {calendar},
day AS (
    SELECT o.date_key, count(o.order_id) AS orders, sum(o.total_amount) AS revenue,
           sum(CAST(o.total_amount * 100 AS HUGEINT)) AS cents, count(o.total_amount) AS n
    FROM fact_order o GROUP BY 1
)
SELECT c.date_value, CAST(coalesce(d.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(d.revenue, 0) AS DECIMAL(28,2)) AS revenue,
       CAST(CAST(sign(d.cents) * ((2 * abs(d.cents) * 10000 + d.n) // (2 * nullif(d.n, 0))) AS DECIMAL(38,0))
            * 0.000001 AS DECIMAL(22,6)) AS aov
FROM cal c LEFT JOIN day d ON d.date_key = c.date_key
