-- Daily team rows numbered within each league, week and team.
SELECT f.league_id, m.matchup_period_id AS week_num, f.team_id, f.scoring_period_id,
  CAST(ROW_NUMBER() OVER (PARTITION BY f.league_id, m.matchup_period_id, f.team_id
                          ORDER BY f.scoring_period_id ASC NULLS LAST, f.points ASC NULLS LAST) AS INTEGER) AS day_of_week,
  f.points
FROM matchup_scoring_period_team f
JOIN matchup m ON f.league_id = m.league_id AND f.matchup_id = m.matchup_id
JOIN team t ON t.team_id = f.team_id
WHERE f.agg_type = 'daily';
