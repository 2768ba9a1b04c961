-- Players added, dropped or traded, from which of a team's days each player was there.
WITH present AS (
  SELECT DISTINCT league_id, team_id, player_id, scoring_period_id AS day
  FROM matchup_scoring_period_player WHERE agg_type = 'daily' AND scoring_period_id IS NOT NULL
), days AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY league_id, team_id ORDER BY day) AS n
  FROM (SELECT DISTINCT league_id, team_id, day FROM present)
), grid AS ( -- every player of a team on every day of the team
  SELECT p.league_id, p.team_id, p.player_id, d.day, d.n, r.day IS NOT NULL AS seen
  FROM (SELECT DISTINCT league_id, team_id, player_id FROM present) p
  JOIN days d USING (league_id, team_id)
  LEFT JOIN present r USING (league_id, team_id, player_id, day)
), runs AS (
  SELECT *, n - ROW_NUMBER() OVER (PARTITION BY league_id, team_id, player_id, seen ORDER BY n) AS run FROM grid
), rosters AS (
  SELECT *, seen OR COUNT(*) OVER (PARTITION BY league_id, team_id, player_id, seen, run) <= 2 AS there FROM runs
), changes AS (
  SELECT *, LAG(there) OVER (PARTITION BY league_id, team_id, player_id ORDER BY n) AS before FROM rosters
), moves AS (
  SELECT league_id, day AS scoring_period_id, team_id, player_id, CASE WHEN there THEN 'add' ELSE 'drop' END AS move
  FROM changes WHERE there <> before
), transfers AS (
  SELECT a.league_id, a.scoring_period_id, a.player_id, d.team_id AS giver, a.team_id AS taker
  FROM moves a JOIN moves d USING (league_id, scoring_period_id, player_id)
  WHERE a.move = 'add' AND d.move = 'drop' AND a.team_id <> d.team_id
), trades AS (
  SELECT t.* FROM transfers t
  WHERE EXISTS (SELECT 1 FROM transfers b WHERE (b.league_id, b.scoring_period_id, b.giver, b.taker) = (t.league_id, t.scoring_period_id, t.taker, t.giver))
)
SELECT m.league_id, m.scoring_period_id, m.team_id, m.player_id, m.move,
  MIN(CASE WHEN m.move = 'add' THEN t.giver ELSE t.taker END) AS traded_with_team_id
FROM moves m LEFT JOIN trades t
  ON (t.league_id, t.scoring_period_id, t.player_id) = (m.league_id, m.scoring_period_id, m.player_id)
  AND m.team_id = CASE WHEN m.move = 'add' THEN t.taker ELSE t.giver END
GROUP BY ALL
