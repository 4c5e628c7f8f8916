WITH v AS (
    SELECT c.customer_id, c.customer_name,
           count(o.order_id) AS orders,
           sum(o.total_amount) AS total_spend,
           sum(CAST(o.total_amount * 100 AS HUGEINT)) AS cents,
           count(o.total_amount) AS n
    FROM fact_order o JOIN dim_customer c ON c.customer_id = o.customer_id
    GROUP BY 1, 2
)
SELECT customer_id, customer_name, CAST(orders AS BIGINT) AS orders,
       CAST(total_spend AS DECIMAL(28,2)) AS total_spend,
       CAST(CAST(sign(cents) * ((2 * abs(cents) * 10000 + n) // (2 * nullif(n, 0))) AS DECIMAL(38,0)) * 0.000001
            AS DECIMAL(22,6)) AS aov
FROM v
