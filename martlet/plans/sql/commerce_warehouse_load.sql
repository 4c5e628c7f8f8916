WITH {calendar},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS n FROM fact_order
),
orders AS (
    SELECT *, customer_id IN (SELECT customer_id FROM dim_customer) AND date_key IN (SELECT date_key FROM cal) AS good
    FROM ranked WHERE n = 1 OR order_id IS NULL
),
items AS (
    SELECT *, product_id IN (SELECT product_id FROM dim_product) AND order_id IN (SELECT order_id FROM orders WHERE good) AS good
    FROM (SELECT DISTINCT * FROM fact_order_item)
),
logins AS (
    SELECT *, customer_id IN (SELECT customer_id FROM dim_customer) AND date_key IN (SELECT date_key FROM cal) AS good
    FROM (SELECT DISTINCT * FROM fact_login)
),
loaded AS (
    SELECT 'dim_date' AS table_name, count(*) AS rows_in, count(*) AS kept, count(*) AS loaded FROM cal
    UNION ALL SELECT 'dim_customer', count(*), count(*), count(*) FROM dim_customer
    UNION ALL SELECT 'dim_product', count(*), count(*), count(*) FROM dim_product
    UNION ALL SELECT 'fact_order', (SELECT count(*) FROM fact_order), count(*), count(*) FILTER (good) FROM orders
    UNION ALL SELECT 'fact_order_item', (SELECT count(*) FROM fact_order_item), count(*), count(*) FILTER (good) FROM items
    UNION ALL SELECT 'fact_login', (SELECT count(*) FROM fact_login), count(*), count(*) FILTER (good) FROM logins
)
SELECT table_name, rows_in, rows_in - kept AS repeats, kept - loaded AS rejected, loaded FROM loaded
