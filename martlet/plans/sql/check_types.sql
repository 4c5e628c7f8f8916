SELECT 'raw_tickets' AS table_name, 'max_length(priority,10)' AS constraint_name,
       CAST(count(*) FILTER (WHERE length(priority) > 10) AS BIGINT) AS violations FROM raw_tickets
UNION ALL SELECT 'raw_tickets', 'max_length(status,15)', count(*) FILTER (WHERE length(status) > 15) FROM raw_tickets
UNION ALL SELECT 'raw_tickets', 'int_range(resolution_minutes)',
    count(*) FILTER (WHERE resolution_minutes NOT BETWEEN -2147483648 AND 2147483647) FROM raw_tickets
UNION ALL SELECT 'raw_tickets', 'tinyint_range(reopened_flag)',
    count(*) FILTER (WHERE reopened_flag NOT BETWEEN -128 AND 127) FROM raw_tickets
UNION ALL SELECT 'raw_tickets', 'tinyint_range(csat_score)',
    count(*) FILTER (WHERE csat_score NOT BETWEEN -128 AND 127) FROM raw_tickets
UNION ALL SELECT 'raw_incidents', 'max_length(severity,10)', count(*) FILTER (WHERE length(severity) > 10) FROM raw_incidents
UNION ALL SELECT 'raw_incidents', 'int_range(duration_minutes)',
    count(*) FILTER (WHERE duration_minutes NOT BETWEEN -2147483648 AND 2147483647) FROM raw_incidents
UNION ALL SELECT 'raw_incidents', 'int_range(customers_affected)',
    count(*) FILTER (WHERE customers_affected NOT BETWEEN -2147483648 AND 2147483647) FROM raw_incidents
UNION ALL SELECT 'raw_incidents', 'tinyint_range(sla_met)',
    count(*) FILTER (WHERE sla_met NOT BETWEEN -128 AND 127) FROM raw_incidents
UNION ALL SELECT 'service_catalog', 'max_length(service_name,50)',
    count(*) FILTER (WHERE length(service_name) > 50) FROM service_catalog
UNION ALL SELECT 'service_catalog', 'max_length(service_category,50)',
    count(*) FILTER (WHERE length(service_category) > 50) FROM service_catalog
UNION ALL SELECT 'team_roster', 'max_length(team_name,50)', count(*) FILTER (WHERE length(team_name) > 50) FROM team_roster
UNION ALL SELECT 'team_roster', 'max_length(region,30)', count(*) FILTER (WHERE length(region) > 30) FROM team_roster
UNION ALL SELECT 'agent_roster', 'max_length(agent_name,60)', count(*) FILTER (WHERE length(agent_name) > 60) FROM agent_roster
UNION ALL SELECT 'agent_roster', 'valid_date(hire_date)',
    count(*) FILTER (WHERE hire_date IS NOT NULL AND (NOT regexp_full_match(hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                                      OR try_strptime(hire_date, '%Y-%m-%d') IS NULL)) FROM agent_roster
