-- Field size and its lower half per league-week.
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
), pairs AS (
  SELECT s.*, o.points AS opponent_points
  FROM sb s JOIN sb o
    ON s.league_id = o.league_id AND s.week_num = o.week_num AND o.team_id = s.opponent_team_id
), outcomes AS (
  SELECT league_id, team_id, team_name, week_num, points, opponent_points, distance_from_median,
    CAST(RANK() OVER (PARTITION BY league_id, week_num ORDER BY distance_from_median ASC NULLS LAST) AS INTEGER) AS week_rank,
    COUNT(*) OVER (PARTITION BY league_id, week_num) AS num_teams,
    CASE WHEN points > opponent_points THEN 1 ELSE 0 END AS wins,
    CASE WHEN points < opponent_points THEN 1 ELSE 0 END AS losses,
    CASE WHEN points = opponent_points THEN 1 ELSE 0 END AS ties,
    CASE WHEN points > median_exact THEN 1 ELSE 0 END AS luck_wins,
    CASE WHEN points < median_exact THEN 1 ELSE 0 END AS luck_losses,
    CASE WHEN points = median_exact THEN 1 ELSE 0 END AS luck_ties
  FROM pairs
), lucky AS (
  SELECT *, num_teams // 2 AS h,
    CAST(CASE WHEN week_rank <= num_teams // 2 AND wins = 1 THEN num_teams // 2 + 1 - week_rank
              WHEN week_rank > num_teams // 2 AND losses = 1 THEN num_teams // 2 - week_rank
              ELSE 0 END AS BIGINT) AS luck_pts
  FROM outcomes
)
SELECT league_id, week_num, COUNT(*) AS num_teams, COUNT(*) // 2 AS half_field FROM outcomes GROUP BY league_id, week_num;
