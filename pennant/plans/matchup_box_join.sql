-- Per current-week game and side, that team's box-score row.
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
), td AS (
  SELECT f.league_id, m.matchup_period_id AS week_num,
    CAST(ROW_NUMBER() OVER (PARTITION BY f.league_id, m.matchup_period_id, f.team_id
                            ORDER BY f.scoring_period_id ASC NULLS LAST, f.points ASC NULLS LAST) AS INTEGER) AS day_of_week,
    f.team_id, t.team_name, f.points AS point_total
  FROM matchup_scoring_period_team f
  JOIN matchup m ON f.league_id = m.league_id AND f.matchup_id = m.matchup_id
  JOIN cw ON cw.league_id = m.league_id AND cw.week_num = m.matchup_period_id
  JOIN team t ON t.team_id = f.team_id
  WHERE f.agg_type = 'daily'
), split AS (
  SELECT league_id, week_num, team_id,
    COALESCE(SUM(point_total), 0) AS total,
    COALESCE(SUM(CASE WHEN position = 'hitter' THEN point_total END), 0) AS offense,
    COALESCE(SUM(CASE WHEN position = 'pitcher' THEN point_total END), 0) AS pitching
  FROM pw GROUP BY league_id, week_num, team_id
  HAVING COUNT(CASE WHEN position = 'hitter' THEN 1 END) > 0 AND COUNT(CASE WHEN position = 'pitcher' THEN 1 END) > 0
), days AS (
  SELECT league_id, week_num, team_id, any_value(team_name) AS team_name,
         list(point_total ORDER BY day_of_week) AS day_points
  FROM td GROUP BY league_id, week_num, team_id
), games AS (
  SELECT m.league_id, m.matchup_period_id AS week_num, m.matchup_id, m.home_team_id, m.away_team_id
  FROM matchup m
  JOIN cw ON cw.league_id = m.league_id AND cw.week_num = m.matchup_period_id
  JOIN team th ON th.team_id = m.home_team_id
  JOIN team ta ON ta.team_id = m.away_team_id
), sides AS (
  SELECT league_id, week_num, matchup_id, 'home' AS side, home_team_id AS team_id FROM games
  UNION ALL
  SELECT league_id, week_num, matchup_id, 'away' AS side, away_team_id AS team_id FROM games
), box AS (
  SELECT d.league_id, d.week_num, d.team_id, d.team_name, d.day_points, s.total, s.offense, s.pitching
  FROM days d JOIN split s USING (league_id, week_num, team_id)
)
SELECT g.league_id, g.week_num, g.matchup_id, g.side, b.team_id, b.team_name, b.day_points, b.total, b.offense, b.pitching
FROM sides g JOIN box b ON b.league_id = g.league_id AND b.week_num = g.week_num AND b.team_id = g.team_id;
