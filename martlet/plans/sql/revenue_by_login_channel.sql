WITH {calendar},
cur AS (
    SELECT order_id, min(updated_at) AS placed_at,
           unnest(arg_max(struct_pack(customer_id, date_key, total_amount), updated_at))
    FROM fact_order WHERE order_id IS NOT NULL GROUP BY order_id
),
led AS (
    SELECT o.order_id, c.year, c.month, o.total_amount, l.login_ts, l.channel,
           row_number() OVER (PARTITION BY o.order_id ORDER BY l.login_ts DESC NULLS LAST, l.channel NULLS LAST) AS n
    FROM cur o JOIN cal c ON c.date_key = o.date_key
    LEFT JOIN fact_login l ON l.customer_id = o.customer_id AND l.login_ts <= o.placed_at
                          AND l.login_ts >= o.placed_at - INTERVAL 720 HOUR
)
SELECT year, month, CASE WHEN login_ts IS NULL THEN 'none' ELSE coalesce(channel, 'unknown') END AS channel,
       count(*) AS orders, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS revenue
FROM led WHERE n = 1 GROUP BY 1, 2, 3
