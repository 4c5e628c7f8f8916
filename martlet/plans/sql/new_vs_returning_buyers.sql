WITH {calendar},
cm AS (
    SELECT DISTINCT o.customer_id, c.year * 12 + c.month - 1 AS mi
    FROM fact_order o JOIN cal c ON c.date_key = o.date_key WHERE o.customer_id IS NOT NULL
),
f AS (SELECT customer_id, min(mi) AS first FROM cm GROUP BY 1)
SELECT CAST(cm.mi // 12 AS INTEGER) AS year, CAST(cm.mi % 12 + 1 AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS buyers,
       CAST(count(*) FILTER (WHERE cm.mi = f.first) AS BIGINT) AS new_buyers,
       CAST(count(*) FILTER (WHERE cm.mi <> f.first) AS BIGINT) AS returning_buyers
FROM cm JOIN f USING (customer_id)
GROUP BY cm.mi ORDER BY 1, 2
