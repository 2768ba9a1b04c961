-- The current week's games with both team names.
WITH counts AS (
  SELECT f.league_id, m.matchup_period_id AS week_num, COUNT(DISTINCT f.scoring_period_id) AS num_days
  FROM matchup_scoring_period_team f
  JOIN matchup m ON f.league_id = m.league_id AND f.matchup_id = m.matchup_id
  GROUP BY f.league_id, m.matchup_period_id
), cw AS (
  SELECT league_id, MAX(CASE WHEN num_days >= 7 THEN week_num END) AS week_num FROM counts GROUP BY league_id
)
SELECT m.league_id, m.matchup_period_id, m.matchup_id, m.home_team_id, th.team_name AS home_team_name,
       m.away_team_id, ta.team_name AS away_team_name
FROM matchup m
JOIN cw ON cw.league_id = m.league_id AND cw.week_num = m.matchup_period_id
JOIN team th ON th.team_id = m.home_team_id
JOIN team ta ON ta.team_id = m.away_team_id;
