-- Each league's latest week with at least seven distinct scoring days.
-- :league_ids (array, NULL for all leagues), :week is unused.
WITH days AS (
  SELECT f.league_id, m.matchup_period_id AS week_num, COUNT(DISTINCT f.scoring_period_id) AS num_days
  FROM matchup_scoring_period_team f
  JOIN matchup m ON f.league_id = m.league_id AND f.matchup_id = m.matchup_id
  WHERE (CAST(:league_ids AS ARRAY<BIGINT>) IS NULL OR array_contains(CAST(:league_ids AS ARRAY<BIGINT>), f.league_id)) AND (CAST(:week AS INT) IS NULL OR TRUE)
  GROUP BY f.league_id, m.matchup_period_id
)
SELECT league_id, MAX(CASE WHEN num_days >= 7 THEN week_num END) AS week_num
FROM days GROUP BY league_id
