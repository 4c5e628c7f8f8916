WITH {calendar},
od AS (SELECT order_id, max(date_key) AS date_key FROM fact_order WHERE order_id IS NOT NULL GROUP BY 1),
lines AS (
    SELECT p.category, c.year, c.month, i.quantity, i.quantity * i.unit_price AS rev
    FROM fact_order_item i
    JOIN od ON od.order_id = i.order_id
    JOIN cal c ON c.date_key = od.date_key
    JOIN dim_product p ON p.product_id = i.product_id
)
SELECT CASE grouping(category, year, month) WHEN 0 THEN 'category_month' WHEN 3 THEN 'category' ELSE 'total' END
           AS level,
       category, year, month, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(rev) AS DECIMAL(38,2)) AS revenue
FROM lines
GROUP BY GROUPING SETS ((category, year, month), (category), ())
