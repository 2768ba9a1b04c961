-- Ids without a matching team, player or game row, with the number of citing rows.
SELECT 'matchup' AS source_table, 'home_team_id' AS ref_column, league_id, home_team_id AS ref_id, COUNT(*) AS n_rows
FROM matchup WHERE home_team_id NOT IN (SELECT team_id FROM team) GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'matchup', 'away_team_id', league_id, away_team_id, COUNT(*)
FROM matchup WHERE away_team_id IS NOT NULL AND away_team_id NOT IN (SELECT team_id FROM team) GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'matchup_scoring_period_team', 'team_id', league_id, team_id, COUNT(*)
FROM matchup_scoring_period_team WHERE team_id NOT IN (SELECT team_id FROM team) GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'matchup_scoring_period_team', 'matchup_id', f.league_id, f.matchup_id, COUNT(*)
FROM matchup_scoring_period_team f
WHERE NOT EXISTS (SELECT 1 FROM matchup m WHERE m.league_id = f.league_id AND m.matchup_id = f.matchup_id)
GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'matchup_scoring_period_player', 'team_id', league_id, team_id, COUNT(*)
FROM matchup_scoring_period_player WHERE team_id NOT IN (SELECT team_id FROM team) GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'matchup_scoring_period_player', 'matchup_id', p.league_id, p.matchup_id, COUNT(*)
FROM matchup_scoring_period_player p
WHERE NOT EXISTS (SELECT 1 FROM matchup m WHERE m.league_id = p.league_id AND m.matchup_id = p.matchup_id)
GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'matchup_scoring_period_player', 'player_id', league_id, player_id, COUNT(*)
FROM matchup_scoring_period_player WHERE player_id NOT IN (SELECT player_id FROM player) GROUP BY 1, 2, 3, 4;
