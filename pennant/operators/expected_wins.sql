-- Wins each team would expect against an average opponent, next to its actual wins.
WITH weekly AS (
  SELECT f.league_id, f.team_id, t.team_name, m.matchup_period_id AS week_num, f.points,
         CASE WHEN f.team_id = m.home_team_id THEN m.away_team_id ELSE m.home_team_id END AS opponent_team_id
  FROM matchup_scoring_period_team f
  JOIN matchup m USING (league_id, matchup_id)
  JOIN team t USING (team_id)
  WHERE f.agg_type = 'weekly'
), outcomes AS (
  SELECT a.league_id, a.team_id, a.team_name, a.week_num, a.points,
         COALESCE(a.points > b.points, FALSE)::INT AS win, COALESCE(a.points < b.points, FALSE)::INT AS loss,
         COALESCE(a.points = b.points, FALSE)::INT AS tie
  FROM weekly a
  JOIN weekly b ON b.league_id = a.league_id AND b.week_num = a.week_num AND b.team_id = a.opponent_team_id
), numbered AS (
  SELECT *, ROW_NUMBER() OVER () AS id FROM outcomes WHERE points IS NOT NULL
), compared AS (
  SELECT a.id, a.league_id, a.team_id, a.win + a.tie / 2 AS actual, COUNT(b.id) AS others,
         COUNT(*) FILTER (b.points < a.points) AS w, COUNT(*) FILTER (b.points > a.points) AS l,
         COUNT(*) FILTER (b.points = a.points) AS t
  FROM numbered a LEFT JOIN numbered b ON b.league_id = a.league_id AND b.week_num = a.week_num AND b.id <> a.id
  GROUP BY ALL
)
SELECT league_id, team_id, SUM(w)::BIGINT AS all_play_wins, SUM(l)::BIGINT AS all_play_losses, SUM(t)::BIGINT AS all_play_ties,
       SUM(CASE WHEN others = 0 THEN 0 ELSE (w + t / 2) / others END) AS expected_wins, SUM(actual) AS actual_wins
FROM compared GROUP BY league_id, team_id;
