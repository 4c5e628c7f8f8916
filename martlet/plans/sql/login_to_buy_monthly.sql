WITH {calendar},
li AS (
    SELECT c.year, c.month, count(DISTINCT l.customer_id) AS users
    FROM fact_login l JOIN cal c ON c.date_key = l.date_key GROUP BY 1, 2
),
bu AS (
    SELECT c.year, c.month, count(DISTINCT o.customer_id) AS buyers
    FROM fact_order o JOIN cal c ON c.date_key = o.date_key GROUP BY 1, 2
)
SELECT li.year, li.month, CAST(li.users AS BIGINT) AS users_logged_in,
       CAST(coalesce(bu.buyers, 0) AS BIGINT) AS buyers,
       CAST(CAST((20000 * coalesce(bu.buyers, 0) + li.users) // (2 * nullif(li.users, 0)) AS DECIMAL(38,0)) * 0.0001
            AS DECIMAL(38,4)) AS login_to_buy_rate
FROM li LEFT JOIN bu ON bu.year = li.year AND bu.month = li.month
ORDER BY 1, 2
