-- Share of leagues that roster and start each player, week by week.
WITH league_weeks AS (
  SELECT p.league_id, p.player_id, m.matchup_period_id AS week_num,
         COALESCE(BOOL_OR(p.lineup_slot_id NOT IN (16, 17)), FALSE) AS started
  FROM matchup_scoring_period_player p JOIN matchup m USING (league_id, matchup_id)
  WHERE p.agg_type = 'daily' GROUP BY ALL
), leagues AS (
  SELECT week_num, COUNT(DISTINCT league_id) AS n FROM league_weeks GROUP BY week_num
), counts AS (
  SELECT player_id, week_num, COUNT(*) AS rostered_leagues, COUNT(*) FILTER (started) AS started_leagues
  FROM league_weeks GROUP BY ALL
)
SELECT c.player_id, c.week_num, c.rostered_leagues, c.started_leagues,
       100.0::DOUBLE * c.rostered_leagues / l.n AS rostered_pct, 100.0::DOUBLE * c.started_leagues / l.n AS started_pct,
       c.rostered_leagues - COALESCE(b.rostered_leagues, 0) AS rostered_change
FROM counts c JOIN leagues l USING (week_num)
LEFT JOIN counts b ON b.player_id = c.player_id AND b.week_num = c.week_num - 1;
