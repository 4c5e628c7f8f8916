WITH {calendar},
d AS (
    SELECT c.date_value, c.year, sum(o.total_amount) AS revenue
    FROM fact_order o JOIN cal c ON c.date_key = o.date_key GROUP BY 1, 2
)
SELECT date_value, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(sum(revenue) OVER (PARTITION BY year ORDER BY date_value
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
            AS DECIMAL(38,2)) AS ytd_revenue
FROM d
