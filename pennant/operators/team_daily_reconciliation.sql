-- Team-days whose daily team score differs from the active players' daily points.
WITH t AS (
  SELECT league_id, team_id, scoring_period_id, SUM(points) AS team_points
  FROM matchup_scoring_period_team WHERE agg_type = 'daily' GROUP BY 1, 2, 3
), p AS (
  SELECT league_id, team_id, scoring_period_id, SUM(points) AS player_points
  FROM matchup_scoring_period_player
  WHERE agg_type = 'daily' AND lineup_slot_id IS NOT NULL AND lineup_slot_id NOT IN (16, 17)
  GROUP BY 1, 2, 3
)
SELECT COALESCE(t.league_id, p.league_id) AS league_id, COALESCE(t.team_id, p.team_id) AS team_id,
       COALESCE(t.scoring_period_id, p.scoring_period_id) AS scoring_period_id, t.team_points, p.player_points
FROM t FULL OUTER JOIN p
  ON t.league_id = p.league_id AND t.team_id = p.team_id AND t.scoring_period_id IS NOT DISTINCT FROM p.scoring_period_id
WHERE t.team_points IS DISTINCT FROM p.player_points;
