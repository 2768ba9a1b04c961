-- Weekly active points per team, player and position, all weeks.
WITH ap AS (
  SELECT p.league_id, m.matchup_period_id AS week_num, p.team_id, p.player_id, p.scoring_period_id, p.points,
         CASE WHEN p.lineup_slot_id IN (13, 14, 15) THEN 'pitcher' ELSE 'hitter' END AS position
  FROM matchup_scoring_period_player p
  JOIN matchup m ON p.league_id = m.league_id AND p.matchup_id = m.matchup_id
  WHERE p.agg_type = 'daily' AND p.lineup_slot_id IS NOT NULL AND p.lineup_slot_id NOT IN (16, 17)
), pps AS (
  SELECT league_id, week_num, team_id, player_id, position, SUM(points) AS point_total
  FROM ap GROUP BY league_id, week_num, team_id, player_id, position
)
SELECT * FROM pps;
