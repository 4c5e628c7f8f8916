SELECT 'bad_total_rows' AS check_name, CAST(count(*) AS BIGINT) AS violations FROM fact_order
WHERE abs(total_amount - (subtotal + tax + shipping)) > 0.02
UNION ALL
SELECT 'orphan_items', CAST(count(*) AS BIGINT) FROM fact_order_item i
WHERE i.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM fact_order o WHERE o.order_id = i.order_id)
UNION ALL
SELECT 'negative_money_rows', CAST(count(*) AS BIGINT) FROM fact_order
WHERE subtotal < 0 OR tax < 0 OR shipping < 0 OR total_amount < 0
UNION ALL
SELECT 'bad_line_total_rows', CAST(count(*) AS BIGINT) FROM fact_order_item
WHERE abs(line_total - quantity * unit_price) > 0.02
