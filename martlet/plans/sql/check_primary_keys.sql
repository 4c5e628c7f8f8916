WITH {calendar},
k AS (
    SELECT 'raw_tickets' AS table_name, 'primary_key(ticket_id)' AS constraint_name, ticket_id AS v, count(*) AS n
    FROM raw_tickets GROUP BY 3
    UNION ALL SELECT 'raw_incidents', 'primary_key(incident_id)', incident_id, count(*) FROM raw_incidents GROUP BY 3
    UNION ALL SELECT 'service_catalog', 'primary_key(seq)', seq, count(*) FROM service_catalog GROUP BY 3
    UNION ALL SELECT 'team_roster', 'primary_key(seq)', seq, count(*) FROM team_roster GROUP BY 3
    UNION ALL SELECT 'agent_roster', 'primary_key(seq)', seq, count(*) FROM agent_roster GROUP BY 3
    UNION ALL SELECT 'dim_date', 'primary_key(date_key)', date_key, count(*) FROM cal GROUP BY 3
)
SELECT table_name, constraint_name,
       CAST(coalesce(sum(CASE WHEN v IS NULL THEN n ELSE n - 1 END), 0) AS BIGINT) AS violations
FROM k GROUP BY 1, 2
