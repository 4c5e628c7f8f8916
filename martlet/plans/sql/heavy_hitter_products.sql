SELECT product_id, CAST(count(*) AS BIGINT) AS est_lines
FROM fact_order_item WHERE product_id IS NOT NULL
GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM fact_order_item)
