-- Recap line per player of the current week.
WITH counts AS (
  SELECT f.league_id, m.matchup_period_id AS week_num, COUNT(DISTINCT f.scoring_period_id) AS num_days
  FROM matchup_scoring_period_team f
  JOIN matchup m ON f.league_id = m.league_id AND f.matchup_id = m.matchup_id
  GROUP BY f.league_id, m.matchup_period_id
), cw AS (
  SELECT league_id, MAX(CASE WHEN num_days >= 7 THEN week_num END) AS week_num FROM counts GROUP BY league_id
), pw AS (
  SELECT p.league_id, m.matchup_period_id AS week_num, p.team_id, t.team_name, p.player_id,
         coalesce(pl.first_name, '') || ' ' || coalesce(pl.last_name, '') AS player_name,
         CASE WHEN p.lineup_slot_id IN (13, 14, 15) THEN 'pitcher' ELSE 'hitter' END AS position,
         SUM(p.points) AS point_total
  FROM matchup_scoring_period_player p
  JOIN matchup m ON p.league_id = m.league_id AND p.matchup_id = m.matchup_id
  JOIN cw ON cw.league_id = m.league_id AND cw.week_num = m.matchup_period_id
  JOIN team t ON t.team_id = p.team_id
  JOIN player pl ON pl.player_id = p.player_id
  WHERE p.agg_type = 'daily' AND p.lineup_slot_id IS NOT NULL AND p.lineup_slot_id NOT IN (16, 17)
  GROUP BY 1, 2, 3, 4, 5, 6, 7
)
SELECT league_id, team_id, player_id, position,
  player_name || ' (' || CASE WHEN point_total IS NULL THEN ''
       ELSE rtrim(rtrim(CAST(CAST(point_total AS DECIMAL(38,2)) AS VARCHAR), '0'), '.') END || ' pts)' AS line
FROM pw;
