-- Player score rows of the games in each league's current week.
WITH counts AS (
  SELECT f.league_id, m.matchup_period_id AS week_num, COUNT(DISTINCT f.scoring_period_id) AS num_days
  FROM matchup_scoring_period_team f
  JOIN matchup m ON f.league_id = m.league_id AND f.matchup_id = m.matchup_id
  GROUP BY f.league_id, m.matchup_period_id
), cw AS (
  SELECT league_id, MAX(CASE WHEN num_days >= 7 THEN week_num END) AS week_num FROM counts GROUP BY league_id
)
SELECT p.* FROM matchup_scoring_period_player p
WHERE EXISTS (SELECT 1 FROM matchup m JOIN cw ON cw.league_id = m.league_id AND cw.week_num = m.matchup_period_id
              WHERE m.league_id = p.league_id AND m.matchup_id = p.matchup_id);
