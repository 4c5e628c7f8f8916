WITH {calendar}
SELECT c.year AS login_year, c.month AS login_month, CAST(count(DISTINCT l.customer_id) AS BIGINT) AS mau
FROM fact_login l JOIN cal c ON c.date_key = l.date_key
GROUP BY 1, 2 ORDER BY 1, 2
