WITH {calendar}
SELECT 'raw_tickets' AS table_name, 'domain(priority)' AS constraint_name,
       CAST(count(*) FILTER (WHERE priority NOT IN ('Low', 'Med', 'High', 'Critical')) AS BIGINT) AS violations
FROM raw_tickets
UNION ALL SELECT 'raw_tickets', 'domain(status)', count(*) FILTER (WHERE status NOT IN ('Open', 'Resolved')) FROM raw_tickets
UNION ALL SELECT 'raw_tickets', 'domain(csat_score)', count(*) FILTER (WHERE csat_score NOT BETWEEN 1 AND 5) FROM raw_tickets
UNION ALL SELECT 'raw_incidents', 'domain(severity)',
    count(*) FILTER (WHERE severity NOT IN ('Sev1', 'Sev2', 'Sev3', 'Sev4')) FROM raw_incidents
UNION ALL SELECT 'raw_incidents', 'domain(sla_met)', count(*) FILTER (WHERE sla_met NOT IN (0, 1)) FROM raw_incidents
UNION ALL SELECT 'dim_date', 'domain(day_of_week)', count(*) FILTER (WHERE day_of_week NOT BETWEEN 1 AND 7) FROM cal
