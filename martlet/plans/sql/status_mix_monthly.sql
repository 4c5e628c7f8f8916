WITH {calendar},
cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
        FROM fact_order WHERE order_id IS NOT NULL) WHERE rn = 1
)
SELECT c.year, c.month,
       coalesce(lower(regexp_replace(o.status, '^\s+|\s+$', '', 'g')), 'unknown') AS status,
       CAST(count(*) AS BIGINT) AS orders
FROM cur o JOIN cal c ON c.date_key = o.date_key
GROUP BY 1, 2, 3
