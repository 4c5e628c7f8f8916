WITH {calendar},
cur AS (
    SELECT order_id, unnest(arg_max(struct_pack(customer_id, date_key), updated_at))
    FROM fact_order WHERE order_id IS NOT NULL GROUP BY order_id
),
numbered AS (
    SELECT o.customer_id, c.date_value, row_number() OVER (PARTITION BY o.customer_id ORDER BY c.date_value) AS n
    FROM cur o JOIN cal c ON c.date_key = o.date_key WHERE o.customer_id IS NOT NULL
),
waits AS (
    SELECT a.customer_id, date_diff('day', a.date_value, coalesce(b.date_value, DATE '2025-12-31')) AS t,
           b.date_value IS NOT NULL AS again
    FROM numbered a LEFT JOIN numbered b ON b.customer_id = a.customer_id AND b.n = 2 WHERE a.n = 1
),
risk AS (
    SELECT t AS days, (SELECT count(*) FROM waits w WHERE w.t >= d.t) AS at_risk, count(*) FILTER (again) AS returned
    FROM waits d GROUP BY t
)
SELECT CAST(days AS INTEGER) AS days, at_risk, returned,
       product(1 - returned / at_risk) OVER (ORDER BY days) AS share_not_returned
FROM risk WHERE returned > 0 ORDER BY days
