-- Season records and luck score per team.
-- :league_ids (array, NULL for all leagues), :week is unused.
WITH weekly AS (
  SELECT f.league_id, f.team_id, t.team_name, m.matchup_period_id AS week_num, f.points,
         CASE WHEN f.team_id = m.home_team_id THEN m.away_team_id ELSE m.home_team_id END AS opponent_team_id
  FROM matchup_scoring_period_team f
  JOIN matchup m ON f.league_id = m.league_id AND f.matchup_id = m.matchup_id
  JOIN team t ON t.team_id = f.team_id
  WHERE f.agg_type = 'weekly'
    AND (CAST(:league_ids AS ARRAY<BIGINT>) IS NULL OR array_contains(CAST(:league_ids AS ARRAY<BIGINT>), f.league_id))
    AND (CAST(:week AS INT) IS NULL OR TRUE)
), med AS (
  SELECT league_id, week_num, COUNT(points) AS num_scores,
         (percentile_disc(0.5) WITHIN GROUP (ORDER BY points) + percentile_disc(0.5) WITHIN GROUP (ORDER BY points DESC)) / 2 AS median_exact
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
  SELECT *, num_teams DIV 2 AS h,
    CAST(CASE WHEN week_rank <= num_teams DIV 2 AND wins = 1 THEN num_teams DIV 2 + 1 - week_rank
              WHEN week_rank > num_teams DIV 2 AND losses = 1 THEN num_teams DIV 2 - week_rank
              ELSE 0 END AS BIGINT) AS luck_pts
  FROM outcomes
), standings AS (
  SELECT league_id, team_id, team_name,
    CAST(SUM(wins) AS BIGINT) AS wins, CAST(SUM(losses) AS BIGINT) AS losses, CAST(SUM(ties) AS BIGINT) AS ties,
    CAST(SUM(luck_wins) AS BIGINT) AS luck_wins, CAST(SUM(luck_losses) AS BIGINT) AS luck_losses,
    CAST(SUM(luck_ties) AS BIGINT) AS luck_ties, CAST(SUM(luck_pts) AS BIGINT) AS luck_pts
  FROM lucky GROUP BY league_id, team_id, team_name
)
SELECT league_id, team_id, team_name, wins, losses, ties, luck_wins, luck_losses, luck_ties, luck_pts FROM standings
