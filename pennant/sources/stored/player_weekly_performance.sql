-- Weekly points of active players per team and position in each league's week.
-- :league_ids (array, NULL for all leagues), :week (NULL for each league's current week).
WITH days AS (
  SELECT f.league_id, m.matchup_period_id AS week_num, COUNT(DISTINCT f.scoring_period_id) AS num_days
  FROM matchup_scoring_period_team f
  JOIN matchup m ON f.league_id = m.league_id AND f.matchup_id = m.matchup_id
  WHERE CAST(:league_ids AS ARRAY<BIGINT>) IS NULL OR array_contains(CAST(:league_ids AS ARRAY<BIGINT>), f.league_id)
  GROUP BY f.league_id, m.matchup_period_id
), chosen AS (
  SELECT league_id, COALESCE(CAST(:week AS INT), MAX(CASE WHEN num_days >= 7 THEN week_num END)) AS week_num
  FROM days GROUP BY league_id
), sums AS (
  SELECT p.league_id, m.matchup_period_id AS week_num, p.team_id, p.player_id,
         CASE WHEN p.lineup_slot_id IN (13, 14, 15) THEN 'pitcher' ELSE 'hitter' END AS position,
         SUM(p.points) AS point_total
  FROM matchup_scoring_period_player p
  JOIN matchup m ON p.league_id = m.league_id AND p.matchup_id = m.matchup_id
  JOIN chosen c ON c.league_id = m.league_id AND c.week_num = m.matchup_period_id
  WHERE p.agg_type = 'daily' AND p.lineup_slot_id IS NOT NULL AND p.lineup_slot_id NOT IN (16, 17)
  GROUP BY 1, 2, 3, 4, 5
)
SELECT s.league_id, s.week_num, s.team_id, t.team_name, s.player_id,
       concat(coalesce(pl.first_name, ''), ' ', coalesce(pl.last_name, '')) AS player_name,
       s.position, s.point_total
FROM sums s
JOIN team t ON t.team_id = s.team_id
JOIN player pl ON pl.player_id = s.player_id
