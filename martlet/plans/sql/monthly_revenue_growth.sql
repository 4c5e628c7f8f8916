WITH {calendar},
m AS (
    SELECT c.year, c.month, c.year * 12 + c.month - 1 AS mi, sum(o.total_amount) AS revenue
    FROM fact_order o JOIN cal c ON c.date_key = o.date_key GROUP BY 1, 2, 3
),
g AS (
    SELECT m.year, m.month, m.revenue, p.revenue AS prev,
           CAST((m.revenue - p.revenue) * 100 AS HUGEINT) AS num, CAST(p.revenue * 100 AS HUGEINT) AS den
    FROM m LEFT JOIN m p ON p.mi = m.mi - 1
)
SELECT year, month, CAST(revenue AS DECIMAL(28,2)) AS revenue, CAST(prev AS DECIMAL(28,2)) AS prev_revenue,
       CAST(CAST(sign(num) * sign(den) * ((2 * abs(num) * 10000 + abs(den)) // (2 * abs(nullif(den, 0))))
                 AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(38,4)) AS growth
FROM g ORDER BY year, month
