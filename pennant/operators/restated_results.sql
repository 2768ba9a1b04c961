-- Games whose winner changes once scores are summed from the clean player scores.
WITH days AS (
  SELECT f.league_id, m.matchup_period_id AS week_num, COUNT(DISTINCT f.scoring_period_id) AS num_days
  FROM matchup_scoring_period_team f JOIN matchup m USING (league_id, matchup_id)
  GROUP BY ALL
), current AS (
  SELECT league_id, MAX(week_num) AS last_week FROM days WHERE num_days >= 7 GROUP BY league_id
), clean AS (
  SELECT league_id, matchup_id, team_id, lineup_slot_id, points
  FROM matchup_scoring_period_player
  WHERE agg_type = 'daily' AND scoring_period_id IS NOT NULL
    AND team_id IN (SELECT team_id FROM team) AND player_id IN (SELECT player_id FROM player)
  QUALIFY ROW_NUMBER() OVER (
    PARTITION BY league_id, matchup_id, team_id, player_id, scoring_period_id
    ORDER BY loaded_at DESC, points DESC NULLS LAST, lineup_slot_id ASC NULLS LAST) = 1
), restated AS (
  SELECT league_id, matchup_id, team_id, SUM(points) AS points
  FROM clean WHERE lineup_slot_id NOT IN (16, 17) GROUP BY ALL
), official AS (
  SELECT league_id, matchup_id, team_id, points
  FROM matchup_scoring_period_team WHERE agg_type = 'weekly'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY league_id, matchup_id, team_id ORDER BY loaded_at DESC, points DESC NULLS LAST) = 1
), results AS (
  SELECT g.league_id, g.matchup_period_id AS week_num, g.matchup_id, g.home_team_id, g.away_team_id,
    oh.points AS official_home_points, oa.points AS official_away_points,
    rh.points AS restated_home_points, ra.points AS restated_away_points,
    CASE SIGN(oh.points - oa.points) WHEN 1 THEN 'home' WHEN -1 THEN 'away' WHEN 0 THEN 'tie' END AS official_result,
    CASE SIGN(rh.points - ra.points) WHEN 1 THEN 'home' WHEN -1 THEN 'away' WHEN 0 THEN 'tie' END AS restated_result
  FROM (SELECT DISTINCT * FROM matchup) g
  JOIN current c ON c.league_id = g.league_id AND g.matchup_period_id <= c.last_week
  JOIN official oh ON (oh.league_id, oh.matchup_id, oh.team_id) = (g.league_id, g.matchup_id, g.home_team_id)
  JOIN official oa ON (oa.league_id, oa.matchup_id, oa.team_id) = (g.league_id, g.matchup_id, g.away_team_id)
  JOIN restated rh ON (rh.league_id, rh.matchup_id, rh.team_id) = (g.league_id, g.matchup_id, g.home_team_id)
  JOIN restated ra ON (ra.league_id, ra.matchup_id, ra.team_id) = (g.league_id, g.matchup_id, g.away_team_id)
)
SELECT * FROM results WHERE official_result <> restated_result;
