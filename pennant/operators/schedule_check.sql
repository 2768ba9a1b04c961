-- Per league-week: games, byes, teams scheduled and teams booked more than once.
WITH g AS (
  SELECT league_id, matchup_period_id AS week_num, COUNT(*) AS n_games,
         COUNT(*) FILTER (WHERE away_team_id IS NULL) AS n_byes
  FROM matchup GROUP BY 1, 2
), sides AS (
  SELECT league_id, matchup_period_id AS week_num, home_team_id AS team_id FROM matchup
  UNION ALL
  SELECT league_id, matchup_period_id, away_team_id FROM matchup WHERE away_team_id IS NOT NULL
), b AS (
  SELECT league_id, week_num, team_id, COUNT(*) AS n FROM sides GROUP BY 1, 2, 3
), t AS (
  SELECT league_id, week_num, COUNT(*) AS n_teams, COUNT(*) FILTER (WHERE n > 1) AS n_double_booked FROM b GROUP BY 1, 2
)
SELECT g.league_id, g.week_num, g.n_games, g.n_byes, COALESCE(t.n_teams, 0) AS n_teams,
       COALESCE(t.n_double_booked, 0) AS n_double_booked
FROM g LEFT JOIN t USING (league_id, week_num);
