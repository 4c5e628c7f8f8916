WITH {calendar},
cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
        FROM fact_order WHERE order_id IS NOT NULL) WHERE rn = 1
),
m AS (
    SELECT c.year, c.month, c.month_name, count(o.order_id) AS orders, sum(o.total_amount) AS revenue,
           sum(CAST(o.total_amount * 100 AS HUGEINT)) AS cents, count(o.total_amount) AS n
    FROM cur o JOIN cal c ON c.date_key = o.date_key GROUP BY 1, 2, 3
)
SELECT year, month, month_name, CAST(orders AS BIGINT) AS orders, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST(CAST(sign(cents) * ((2 * abs(cents) * 10000 + n) // (2 * nullif(n, 0))) AS DECIMAL(38,0)) * 0.000001
            AS DECIMAL(22,6)) AS aov
FROM m ORDER BY year, month
