-- The games of each league's week, with home and away team names.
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
)
SELECT m.league_id, m.matchup_period_id, m.matchup_id,
       m.home_team_id, th.team_name AS home_team_name,
       m.away_team_id, ta.team_name AS away_team_name
FROM matchup m
JOIN chosen c ON c.league_id = m.league_id AND c.week_num = m.matchup_period_id
JOIN team th ON th.team_id = m.home_team_id
JOIN team ta ON ta.team_id = m.away_team_id
