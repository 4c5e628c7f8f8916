WITH {calendar},
li AS (
    SELECT DISTINCT c.year, c.month, l.customer_id
    FROM fact_login l JOIN cal c ON c.date_key = l.date_key WHERE l.customer_id IS NOT NULL
),
bu AS (
    SELECT DISTINCT c.year, c.month, o.customer_id
    FROM fact_order o JOIN cal c ON c.date_key = o.date_key WHERE o.customer_id IS NOT NULL
),
m AS (
    SELECT li.year, li.month, count(*) AS users, count(bu.customer_id) AS buyers
    FROM li LEFT JOIN bu ON bu.year = li.year AND bu.month = li.month AND bu.customer_id = li.customer_id
    GROUP BY 1, 2
)
SELECT year, month, CAST(users AS BIGINT) AS users_logged_in, CAST(buyers AS BIGINT) AS buyers_logged_in,
       CAST(CAST((20000 * buyers + users) // (2 * users) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(38,4)) AS rate
FROM m
