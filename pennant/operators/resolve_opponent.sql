-- Each team's opponent in every scheduled game.
SELECT league_id, matchup_id, matchup_period_id AS week_num, home_team_id AS team_id,
       away_team_id AS opponent_team_id, TRUE AS is_home
FROM matchup
UNION ALL
SELECT league_id, matchup_id, matchup_period_id AS week_num, away_team_id AS team_id,
       home_team_id AS opponent_team_id, FALSE AS is_home
FROM matchup WHERE away_team_id IS NOT NULL;
