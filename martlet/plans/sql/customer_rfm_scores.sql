WITH {calendar},
cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
        FROM fact_order WHERE order_id IS NOT NULL) WHERE rn = 1
),
k AS (
    SELECT o.customer_id, c.date_value, o.total_amount
    FROM cur o JOIN cal c ON c.date_key = o.date_key
    WHERE o.customer_id IN (SELECT customer_id FROM dim_customer)
),
m AS (
    SELECT customer_id, CAST(DATE '2025-12-31' - max(date_value) AS INTEGER) AS recency_days,
           CAST(count(*) AS BIGINT) AS frequency, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS monetary
    FROM k GROUP BY 1
),
n AS (SELECT count(*) AS n FROM m),
p AS (
    SELECT m.*,
           row_number() OVER (ORDER BY recency_days DESC, customer_id) AS pr,
           row_number() OVER (ORDER BY frequency, customer_id) AS pf,
           row_number() OVER (ORDER BY monetary, customer_id) AS pm
    FROM m
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST((5 * (pr - 1)) // n + 1 AS INTEGER) AS r_score,
       CAST((5 * (pf - 1)) // n + 1 AS INTEGER) AS f_score,
       CAST((5 * (pm - 1)) // n + 1 AS INTEGER) AS m_score
FROM p, n
