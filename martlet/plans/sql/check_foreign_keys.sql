WITH {calendar},
r AS (
    SELECT 'raw_tickets' AS t, 'foreign_key(date_key)' AS c,
           count(*) FILTER (WHERE date_key NOT IN (SELECT date_key FROM cal)) AS v FROM raw_tickets
    UNION ALL SELECT 'raw_tickets', 'foreign_key(service_id)',
           count(*) FILTER (WHERE service_id NOT IN (SELECT seq FROM service_catalog)) FROM raw_tickets
    UNION ALL SELECT 'raw_tickets', 'foreign_key(team_id)',
           count(*) FILTER (WHERE team_id NOT IN (SELECT seq FROM team_roster)) FROM raw_tickets
    UNION ALL SELECT 'raw_tickets', 'foreign_key(agent_id)',
           count(*) FILTER (WHERE agent_id NOT IN (SELECT seq FROM agent_roster)) FROM raw_tickets
    UNION ALL SELECT 'raw_incidents', 'foreign_key(date_key)',
           count(*) FILTER (WHERE date_key NOT IN (SELECT date_key FROM cal)) FROM raw_incidents
    UNION ALL SELECT 'raw_incidents', 'foreign_key(service_id)',
           count(*) FILTER (WHERE service_id NOT IN (SELECT seq FROM service_catalog)) FROM raw_incidents
    UNION ALL SELECT 'raw_incidents', 'foreign_key(team_id)',
           count(*) FILTER (WHERE team_id NOT IN (SELECT seq FROM team_roster)) FROM raw_incidents
    UNION ALL SELECT 'agent_roster', 'foreign_key(team_id)',
           count(*) FILTER (WHERE team_id NOT IN (SELECT seq FROM team_roster)) FROM agent_roster
)
SELECT t AS table_name, c AS constraint_name, CAST(v AS BIGINT) AS violations FROM r
