WITH {calendar},
cur AS (
    SELECT order_id, arg_max(struct_pack(k := date_key), updated_at).k AS date_key
    FROM fact_order WHERE order_id IS NOT NULL GROUP BY order_id
),
lines AS (
    SELECT i.product_id, c.year, (c.year - 2024) * 12 + c.month AS m,
           coalesce(CAST(i.quantity * i.unit_price * 100 AS HUGEINT), 0) AS cents
    FROM fact_order_item i JOIN cur o ON o.order_id = i.order_id JOIN cal c ON c.date_key = o.date_key
),
s AS (
    SELECT product_id, sum(cents) FILTER (year = 2024) AS y1, sum(cents) FILTER (year = 2025) AS y2,
           sum((2 * m - 25) * cents) AS moment
    FROM lines GROUP BY product_id
)
SELECT p.product_id, p.product_name,
       CAST(CAST(coalesce(y1, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS revenue_2024,
       CAST(CAST(coalesce(y2, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS revenue_2025,
       CAST(CAST(sign(moment) * ((2 * abs(moment) + 2300) // 4600) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS monthly_trend
FROM s JOIN dim_product p ON p.product_id = s.product_id
ORDER BY monthly_trend DESC, product_id
