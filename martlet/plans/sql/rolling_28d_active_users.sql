WITH {calendar},
a AS (
    SELECT DISTINCT c.date_value AS d, l.customer_id
    FROM fact_login l JOIN cal c ON c.date_key = l.date_key WHERE l.customer_id IS NOT NULL
)
SELECT c.date_value, CAST(count(DISTINCT a.customer_id) AS BIGINT) AS active_28d
FROM cal c LEFT JOIN a ON a.d BETWEEN c.date_value - INTERVAL 27 DAY AND c.date_value
GROUP BY 1
