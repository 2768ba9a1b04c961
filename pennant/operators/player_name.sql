-- Display name of every player.
SELECT player_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS player_name FROM player;
