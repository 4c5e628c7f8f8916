WITH {calendar}
SELECT c.date_value, CAST(count(DISTINCT l.customer_id) AS BIGINT) AS dau
FROM fact_login l JOIN cal c ON c.date_key = l.date_key
GROUP BY 1
