-- Per current-week game and side, that team's top hitters, top pitchers and worst player.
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
), tops AS (
  SELECT * FROM (
    SELECT league_id, week_num, team_id, position, player_id, player_name, point_total,
      CAST(ROW_NUMBER() OVER (PARTITION BY league_id, team_id, position ORDER BY point_total DESC NULLS LAST, player_id) AS INTEGER) AS rank
    FROM pw) WHERE rank <= 3
), worst AS (
  SELECT league_id, week_num, team_id, player_id, player_name, point_total FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY league_id, team_id ORDER BY point_total ASC NULLS LAST, player_id, position) AS r
    FROM pw) WHERE r = 1
), people AS (
  SELECT league_id, week_num, team_id, CASE WHEN position = 'pitcher' THEN 'top_pitcher' ELSE 'top_hitter' END AS category,
         rank, player_id, player_name, point_total FROM tops
  UNION ALL
  SELECT league_id, week_num, team_id, 'worst', 1, player_id, player_name, point_total FROM worst
)
SELECT g.league_id, g.week_num, g.matchup_id, g.side, g.team_id, p.category, p.rank, p.player_id, p.player_name, p.point_total
FROM sides g JOIN people p ON p.league_id = g.league_id AND p.week_num = g.week_num AND p.team_id = g.team_id;
