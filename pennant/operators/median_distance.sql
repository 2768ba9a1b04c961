-- Distance of each weekly score from its league-week median.
WITH weekly AS (
  SELECT f.league_id, f.team_id, t.team_name, m.matchup_period_id AS week_num, f.points,
         CASE WHEN f.team_id = m.home_team_id THEN m.away_team_id ELSE m.home_team_id END AS opponent_team_id
  FROM matchup_scoring_period_team f
  JOIN matchup m ON f.league_id = m.league_id AND f.matchup_id = m.matchup_id
  JOIN team t ON t.team_id = f.team_id
  WHERE f.agg_type = 'weekly'
), med AS (
  SELECT league_id, week_num, COUNT(points) AS num_scores,
         (quantile_disc(points, 0.5) + -quantile_disc(-points, 0.5)) * 0.5 AS median_exact
  FROM weekly GROUP BY league_id, week_num
), sb AS (
  SELECT w.*, med.median_exact, CAST(med.median_exact AS DOUBLE) AS median_points,
         CAST(w.points - med.median_exact AS DOUBLE) AS distance_from_median
  FROM weekly w JOIN med USING (league_id, week_num)
)
SELECT league_id, week_num, team_id, points, median_points, distance_from_median FROM sb;
