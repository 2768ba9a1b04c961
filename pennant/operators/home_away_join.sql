-- Every scheduled game with both team names.
SELECT m.league_id, m.matchup_period_id, m.matchup_id, m.home_team_id, th.team_name AS home_team_name,
       m.away_team_id, ta.team_name AS away_team_name
FROM matchup m
JOIN team th ON th.team_id = m.home_team_id
JOIN team ta ON ta.team_id = m.away_team_id;
