SELECT p.product_id, p.product_name,
       CAST(sum(i.quantity) AS BIGINT) AS units_sold,
       CAST(sum(i.quantity * i.unit_price) AS DECIMAL(38,2)) AS revenue
FROM fact_order_item i JOIN dim_product p ON p.product_id = i.product_id
GROUP BY p.product_id, p.product_name
