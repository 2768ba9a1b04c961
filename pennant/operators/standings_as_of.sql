-- Luck standings from the rows loaded until each day, computed anew for every day with loads.
WITH load_days AS (
  SELECT DISTINCT CAST(loaded_at AS DATE) AS day FROM matchup_scoring_period_team WHERE agg_type = 'weekly'
), rows_known AS (
  SELECT d.day, s.league_id, m.matchup_period_id AS week_num, s.team_id, s.points,
    CASE WHEN s.team_id = m.home_team_id THEN m.away_team_id ELSE m.home_team_id END AS opponent
  FROM load_days d JOIN matchup_scoring_period_team s ON CAST(s.loaded_at AS DATE) <= d.day
  JOIN matchup m USING (league_id, matchup_id) JOIN team t ON t.team_id = s.team_id
  WHERE s.agg_type = 'weekly'
), board AS (
  SELECT *, points - CAST(MEDIAN(points) OVER (PARTITION BY day, league_id, week_num) AS DECIMAL(14,3)) AS distance FROM rows_known
), pairs AS (
  SELECT a.*, b.points AS other_points FROM board a
  JOIN rows_known b ON (b.day, b.league_id, b.week_num, b.team_id) = (a.day, a.league_id, a.week_num, a.opponent)
), ranked AS (
  SELECT *, RANK() OVER (PARTITION BY day, league_id, week_num ORDER BY distance NULLS LAST) AS place,
    COUNT(*) OVER (PARTITION BY day, league_id, week_num) // 2 AS half FROM pairs
), sums AS (
  SELECT league_id, team_id, day,
    COUNT(*) FILTER (points > other_points) AS wins, COUNT(*) FILTER (points < other_points) AS losses, COUNT(*) FILTER (points = other_points) AS ties,
    COUNT(*) FILTER (distance > 0) AS luck_wins, COUNT(*) FILTER (distance < 0) AS luck_losses, COUNT(*) FILTER (distance = 0) AS luck_ties,
    CAST(SUM(CASE WHEN place <= half AND points > other_points THEN half + 1 - place
      WHEN place > half AND points < other_points THEN half - place ELSE 0 END) AS BIGINT) AS luck_pts
  FROM ranked GROUP BY ALL
), changes AS (
  SELECT * FROM sums
  QUALIFY (wins, losses, ties, luck_wins, luck_losses, luck_ties, luck_pts) IS DISTINCT FROM
    LAG((wins, losses, ties, luck_wins, luck_losses, luck_ties, luck_pts)) OVER (PARTITION BY league_id, team_id ORDER BY day)
)
SELECT league_id, team_id, day AS from_date,
  CAST(LEAD(day) OVER (PARTITION BY league_id, team_id ORDER BY day) - INTERVAL 1 DAY AS DATE) AS to_date,
  wins, losses, ties, luck_wins, luck_losses, luck_ties, luck_pts
FROM changes
