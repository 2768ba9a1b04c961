-- Standing, games back of the last playoff place and weeks left of each team.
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
), days AS (
  SELECT f.league_id, m.matchup_period_id AS week_num, COUNT(DISTINCT f.scoring_period_id) AS num_days
  FROM matchup_scoring_period_team f JOIN matchup m USING (league_id, matchup_id)
  GROUP BY ALL
), race AS (
  SELECT league_id, playoff_teams, regular_season_weeks, MAX(week_num) AS current_week
  FROM league JOIN days USING (league_id)
  WHERE num_days >= 7 AND playoff_teams IS NOT NULL AND regular_season_weeks IS NOT NULL GROUP BY ALL
), records AS (
  SELECT league_id, team_id, team_name, playoff_teams, regular_season_weeks, current_week,
         SUM(win)::BIGINT AS wins, SUM(loss)::BIGINT AS losses, SUM(tie)::BIGINT AS ties
  FROM outcomes JOIN race USING (league_id)
  WHERE week_num <= LEAST(current_week, regular_season_weeks) GROUP BY ALL
), placed AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY league_id ORDER BY wins DESC, team_id)::INT AS standing FROM records
)
SELECT p.league_id, p.standing, p.team_id, p.team_name, p.wins, p.losses, p.ties,
       ((l.wins - p.wins) + (p.losses - l.losses)) / 2 AS games_back,
       GREATEST(p.regular_season_weeks - p.current_week, 0) AS weeks_left
FROM placed p LEFT JOIN placed l ON l.league_id = p.league_id AND l.standing = p.playoff_teams;
