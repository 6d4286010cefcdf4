WITH finished AS (
  SELECT l.*, read_instant(g.date) AS moment, year(l.date - INTERVAL 6 MONTH)::INTEGER AS own_season
  FROM current_games g JOIN local_games l USING (row_no)
  WHERE is_finished AND l.date IS NOT NULL
), results AS (
  SELECT r.*, own_season FROM team_results r JOIN finished ON id = game_id
), measured AS (
  SELECT *,
         {SIDES: (SELECT avg(won) FROM results e
                  WHERE e.team_id = g.#_team_id AND e.side = '#'
                    AND e.own_season = g.own_season AND e.moment < g.moment) AS #_share},
         (SELECT avg(won) FROM results e
          WHERE e.team_id = g.home_team_id AND e.own_season = g.own_season AND e.moment < g.moment) AS team_share,
         floor(epoch(make_timestamp(own_season + 1, 4, 15, 0, 0, 0) - date) / 86400)::BIGINT AS days
  FROM finished g
  WHERE date >= TIMESTAMP '2020-01-01'
)
SELECT row_no, date, home_team_score, visitor_team_score, home_team_id, visitor_team_id,
       own_season AS season,
       outcome,
       {SIDES: #_share AS #_seasonal_win_percentage},
       {SIDES: CASE WHEN #_share >= 0.5 THEN 1 ELSE 0 END AS #_in_playoff_hunt},
       CASE WHEN month(date) BETWEEN 4 AND 6 THEN 1 ELSE 0 END AS is_playoff,
       days AS days_remaining,
       greatest(0, 1 - days / 365) AS late_season_weight,
       team_share AS team_win_percentage,
       CASE WHEN team_share >= 0.5 THEN 1 ELSE 0 END AS in_playoff_hunt,
       late_season_weight * in_playoff_hunt AS late_playoff_weight
FROM measured
