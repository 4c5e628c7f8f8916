WITH {calendar}
SELECT c.year, c.month, c.month_name, CAST(count(DISTINCT l.customer_id) AS BIGINT) AS mau
FROM fact_login l JOIN cal c ON c.date_key = l.date_key
GROUP BY 1, 2, 3 ORDER BY 1, 2
