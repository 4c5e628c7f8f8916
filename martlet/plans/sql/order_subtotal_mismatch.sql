WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
        FROM fact_order WHERE order_id IS NOT NULL) WHERE rn = 1
),
it AS (SELECT order_id, sum(line_total) AS t FROM fact_order_item GROUP BY 1)
SELECT c.order_id, c.subtotal, CAST(coalesce(it.t, 0) AS DECIMAL(28,2)) AS items_total,
       CAST(c.subtotal - coalesce(it.t, 0) AS DECIMAL(29,2)) AS difference
FROM cur c LEFT JOIN it ON it.order_id = c.order_id
WHERE c.subtotal IS NOT NULL AND abs(c.subtotal - coalesce(it.t, 0)) > 0.02
