SELECT incident_id, reason, date, year, community FROM {{checked}} WHERE reason IS NOT NULL
