WITH f AS (
    SELECT order_id, updated_at,
           coalesce(abs(total_amount - (subtotal + tax + shipping)) > 0.02, false) AS bt,
           coalesce(subtotal < 0, false) OR coalesce(tax < 0, false) OR coalesce(shipping < 0, false)
               OR coalesce(total_amount < 0, false) AS nm
    FROM fact_order
)
SELECT order_id, updated_at,
       CASE WHEN bt AND nm THEN ['bad_total', 'negative_money'] WHEN bt THEN ['bad_total']
            ELSE ['negative_money'] END AS reasons
FROM f WHERE bt OR nm
