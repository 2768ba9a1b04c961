-- Team-weeks whose weekly total row differs from the sum of the daily rows.
WITH s AS (
  SELECT f.league_id, f.team_id, m.matchup_period_id AS week_num,
    SUM(CASE WHEN f.agg_type = 'weekly' THEN f.points END) AS weekly_points,
    SUM(CASE WHEN f.agg_type = 'daily' THEN f.points END) AS daily_points
  FROM matchup_scoring_period_team f
  JOIN matchup m ON f.league_id = m.league_id AND f.matchup_id = m.matchup_id
  WHERE f.agg_type IN ('daily', 'weekly')
  GROUP BY 1, 2, 3
)
SELECT * FROM s WHERE weekly_points IS DISTINCT FROM daily_points;
