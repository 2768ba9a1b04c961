-- Each team's points by day in its league's week, days numbered as they were scored.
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
SELECT f.league_id, c.week_num,
       CAST(ROW_NUMBER() OVER (PARTITION BY f.league_id, f.team_id ORDER BY f.scoring_period_id NULLS LAST, f.points NULLS LAST) AS INT) AS day_of_week,
       f.team_id, t.team_name, f.points AS point_total
FROM matchup_scoring_period_team f
JOIN matchup m ON f.league_id = m.league_id AND f.matchup_id = m.matchup_id
JOIN chosen c ON c.league_id = m.league_id AND c.week_num = m.matchup_period_id
JOIN team t ON t.team_id = f.team_id
WHERE f.agg_type = 'daily'
