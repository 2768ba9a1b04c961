-- Player score rows with team and player names.
SELECT p.*, t.team_name, pl.first_name, pl.last_name
FROM matchup_scoring_period_player p
JOIN team t ON t.team_id = p.team_id
JOIN player pl ON pl.player_id = p.player_id;
