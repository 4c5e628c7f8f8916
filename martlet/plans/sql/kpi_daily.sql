WITH {calendar},
day AS (
    SELECT c.date_value, c.year, c.month, c.month_name,
           count(o.order_id) AS orders,
           sum(o.total_amount) AS revenue,
           sum(CAST(o.total_amount * 100 AS HUGEINT)) AS cents,
           count(o.total_amount) AS n
    FROM fact_order o JOIN cal c ON c.date_key = o.date_key
    GROUP BY 1, 2, 3, 4
)
SELECT date_value, year, month, month_name, CAST(orders AS BIGINT) AS orders,
       CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST(CAST(sign(cents) * ((2 * abs(cents) * 10000 + n) // (2 * n)) AS DECIMAL(38,0)) * 0.000001
            AS DECIMAL(22,6)) AS aov
FROM day
