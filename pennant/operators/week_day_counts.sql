-- Distinct scoring days per league-week, all grains and teams together.
SELECT f.league_id, m.matchup_period_id AS week_num, COUNT(DISTINCT f.scoring_period_id) AS num_days
FROM matchup_scoring_period_team f
JOIN matchup m ON f.league_id = m.league_id AND f.matchup_id = m.matchup_id
GROUP BY f.league_id, m.matchup_period_id;
