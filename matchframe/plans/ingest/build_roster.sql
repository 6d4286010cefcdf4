SELECT * EXCLUDE (fetched_at)
         REPLACE (coalesce(team, '') AS team, coalesce(team_id::VARCHAR, '') AS team_id)
FROM player_records
