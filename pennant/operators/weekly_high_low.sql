-- Highest and lowest weekly score of each league-week with their teams.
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
, ranked AS (
  SELECT league_id, week_num, team_id, team_name, points,
    ROW_NUMBER() OVER (PARTITION BY league_id, week_num ORDER BY points DESC, team_id ASC) AS hi,
    ROW_NUMBER() OVER (PARTITION BY league_id, week_num ORDER BY points ASC, team_id ASC) AS lo
  FROM sb WHERE points IS NOT NULL
)
SELECT h.league_id, h.week_num, h.team_id AS high_team_id, h.team_name AS high_team_name, h.points AS high_points,
       l.team_id AS low_team_id, l.team_name AS low_team_name, l.points AS low_points
FROM ranked h JOIN ranked l ON h.league_id = l.league_id AND h.week_num = l.week_num
WHERE h.hi = 1 AND l.lo = 1;
