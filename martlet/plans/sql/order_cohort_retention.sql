WITH {calendar},
cm AS (
    SELECT DISTINCT o.customer_id, c.year * 12 + c.month - 1 AS mi
    FROM fact_order o JOIN cal c ON c.date_key = o.date_key WHERE o.customer_id IS NOT NULL
),
f AS (SELECT customer_id, min(mi) AS cohort FROM cm GROUP BY 1),
k AS (
    SELECT f.cohort, cm.mi - f.cohort AS k, count(*) AS customers
    FROM cm JOIN f USING (customer_id) GROUP BY 1, 2
),
z AS (SELECT cohort, customers AS size FROM k WHERE k = 0)
SELECT CAST(k.cohort // 12 AS INTEGER) AS cohort_year, CAST(k.cohort % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(k.k AS INTEGER) AS months_since, CAST(k.customers AS BIGINT) AS customers,
       CAST(z.size AS BIGINT) AS cohort_size,
       CAST(CAST((20000 * k.customers + z.size) // (2 * z.size) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(38,4))
           AS retention
FROM k JOIN z USING (cohort)
