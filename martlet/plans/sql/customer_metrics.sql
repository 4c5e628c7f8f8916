WITH done AS (
    SELECT customer_id, count(*) AS n, sum(total_amount) AS v
    FROM fact_order WHERE lower(trim(status)) = 'completed' GROUP BY 1
)
SELECT c.customer_id, c.customer_name,
       CAST(coalesce(d.n, 0) AS BIGINT) AS orders_completed,
       CAST(coalesce(d.v, 0) AS DECIMAL(28,2)) AS lifetime_value_completed
FROM dim_customer c LEFT JOIN done d ON d.customer_id = c.customer_id
ORDER BY lifetime_value_completed DESC, c.customer_id
