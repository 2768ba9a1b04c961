-- Player score rows with their game's week and pairing.
SELECT p.*, m.matchup_period_id AS week_num, m.home_team_id, m.away_team_id
FROM matchup_scoring_period_player p
JOIN matchup m ON p.league_id = m.league_id AND p.matchup_id = m.matchup_id;
