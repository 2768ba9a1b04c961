-- Each league's 25 best players of its current week that are on none of its rosters.
WITH days AS (
  SELECT f.league_id, m.matchup_period_id AS week_num, COUNT(DISTINCT f.scoring_period_id) AS num_days
  FROM matchup_scoring_period_team f JOIN matchup m USING (league_id, matchup_id)
  GROUP BY ALL
), current AS (
  SELECT league_id, MAX(week_num) AS week_num FROM days WHERE num_days >= 7 GROUP BY league_id
), scores AS (
  SELECT p.league_id, p.player_id, m.matchup_period_id AS week_num, p.points
  FROM matchup_scoring_period_player p JOIN matchup m USING (league_id, matchup_id)
  WHERE p.agg_type = 'daily'
), means AS (
  SELECT week_num, player_id, COUNT(DISTINCT league_id) AS num_leagues,
         -- Hundredths rounded half away from zero, in whole numbers.
         (SIGN(SUM(points)) * ((2 * ABS(SUM(points) * 100)::BIGINT + COUNT(*)) // (2 * COUNT(*))) / 100)::DECIMAL(12, 2) AS avg_points
  FROM scores WHERE points IS NOT NULL GROUP BY ALL
)
SELECT c.league_id, c.week_num,
       CAST(ROW_NUMBER() OVER (PARTITION BY c.league_id ORDER BY a.avg_points DESC, a.player_id) AS INTEGER) AS place,
       a.player_id, COALESCE(p.first_name, '') || ' ' || COALESCE(p.last_name, '') AS player_name, a.avg_points, a.num_leagues
FROM current c JOIN means a USING (week_num) JOIN player p USING (player_id)
WHERE NOT EXISTS (
  FROM scores s WHERE s.league_id = c.league_id AND s.week_num = c.week_num AND s.player_id = a.player_id)
QUALIFY place <= 25;
