-- Subject and heading of each league's recap for its current week.
WITH counts AS (
  SELECT f.league_id, m.matchup_period_id AS week_num, COUNT(DISTINCT f.scoring_period_id) AS num_days
  FROM matchup_scoring_period_team f
  JOIN matchup m ON f.league_id = m.league_id AND f.matchup_id = m.matchup_id
  GROUP BY f.league_id, m.matchup_period_id
), cw AS (
  SELECT league_id, MAX(CASE WHEN num_days >= 7 THEN week_num END) AS week_num FROM counts GROUP BY league_id
)
SELECT league_id, week_num, 'Week ' || CAST(week_num AS VARCHAR) || ' Fantasy Recap' AS subject,
       'Week ' || CAST(week_num AS VARCHAR) || ' Summary 🦆⚾' AS heading
FROM cw WHERE week_num IS NOT NULL;
