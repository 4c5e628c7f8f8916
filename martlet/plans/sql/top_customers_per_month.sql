WITH {calendar},
s AS (
    SELECT c.year, c.month, o.customer_id, sum(o.total_amount) AS spend
    FROM fact_order o JOIN cal c ON c.date_key = o.date_key
    WHERE o.customer_id IS NOT NULL AND o.total_amount IS NOT NULL
    GROUP BY 1, 2, 3
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY spend DESC, customer_id) AS rank FROM s
)
SELECT year, month, CAST(rank AS INTEGER) AS rank, customer_id, CAST(spend AS DECIMAL(28,2)) AS spend
FROM r WHERE rank <= 10
