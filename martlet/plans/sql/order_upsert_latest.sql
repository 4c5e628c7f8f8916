SELECT order_id, customer_id, date_key, status, subtotal, tax, shipping, total_amount, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
    FROM fact_order WHERE order_id IS NOT NULL) WHERE rn = 1
