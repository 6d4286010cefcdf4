WITH exported AS (
  SELECT *, row_number() OVER (ORDER BY crawl_id, page, fetch_id, pos) - 1 AS row_no,
         CASE WHEN home_team_score > visitor_team_score THEN 1 ELSE 0 END AS outcome
  FROM game_records
), measured AS (
  SELECT *,
         {SIDES: CASE WHEN #_team_id IS NOT NULL THEN
                   avg(outcome) OVER (PARTITION BY #_team_id ORDER BY date, row_no) END AS #_share},
         floor(epoch(TIMESTAMP '2025-04-15' - date) / 86400)::BIGINT AS days,
         team_wins / nullif(team_games_played, 0) AS team_share
  FROM exported
  JOIN teams ON team_id = home_team_id
  WHERE date >= TIMESTAMP '2020-01-01'
)
SELECT row_no, id, date, home_team_score, visitor_team_score, home_team_id, visitor_team_id,
       year(date)::INTEGER AS season,
       outcome,
       {SIDES: #_share AS #_seasonal_win_percentage},
       {SIDES: CASE WHEN #_share >= 0.5 THEN 1 ELSE 0 END AS #_in_playoff_hunt},
       CASE WHEN month(date) >= 4 THEN 1 ELSE 0 END AS is_playoff,
       days AS days_remaining,
       greatest(0, 1 - days / 365) AS late_season_weight,
       team_share AS team_win_percentage,
       CASE WHEN team_share >= 0.5 THEN 1 ELSE 0 END AS in_playoff_hunt,
       late_season_weight * in_playoff_hunt AS late_playoff_weight
FROM measured
