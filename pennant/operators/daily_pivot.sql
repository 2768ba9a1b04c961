-- Wide table of each team's current-week points, one column per day.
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
)
SELECT league_id, week_num, team_id, team_name,
  MAX(CASE WHEN day_of_week = 1 THEN point_total END) AS day_1, MAX(CASE WHEN day_of_week = 2 THEN point_total END) AS day_2, MAX(CASE WHEN day_of_week = 3 THEN point_total END) AS day_3, MAX(CASE WHEN day_of_week = 4 THEN point_total END) AS day_4, MAX(CASE WHEN day_of_week = 5 THEN point_total END) AS day_5, MAX(CASE WHEN day_of_week = 6 THEN point_total END) AS day_6, MAX(CASE WHEN day_of_week = 7 THEN point_total END) AS day_7, MAX(CASE WHEN day_of_week = 8 THEN point_total END) AS day_8, MAX(CASE WHEN day_of_week = 9 THEN point_total END) AS day_9, MAX(CASE WHEN day_of_week = 10 THEN point_total END) AS day_10, MAX(CASE WHEN day_of_week = 11 THEN point_total END) AS day_11, MAX(CASE WHEN day_of_week = 12 THEN point_total END) AS day_12, MAX(CASE WHEN day_of_week = 13 THEN point_total END) AS day_13, MAX(CASE WHEN day_of_week = 14 THEN point_total END) AS day_14, 
  COUNT(*) AS n_days
FROM td GROUP BY league_id, week_num, team_id, team_name;
