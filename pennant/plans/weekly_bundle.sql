-- Per team of each league's current week: standings, box-score totals and performer ids.
WITH weekly AS (
  SELECT f.league_id, f.team_id, t.team_name, m.matchup_period_id AS week_num, f.points,
         CASE WHEN f.team_id = m.home_team_id THEN m.away_team_id ELSE m.home_team_id END AS opponent_team_id
  FROM matchup_scoring_period_team f
  JOIN matchup m ON f.league_id = m.league_id AND f.matchup_id = m.matchup_id
  JOIN team t ON t.team_id = f.team_id
  WHERE f.agg_type = 'weekly'
), med AS (
  SELECT league_id, week_num, COUNT(points) AS num_scores,
         (quantile_disc(points, 0.5) + -quantile_disc(-points, 0.5)) * 0.5 AS median_exact
  FROM weekly GROUP BY league_id, week_num
), sb AS (
  SELECT w.*, med.median_exact, CAST(med.median_exact AS DOUBLE) AS median_points,
         CAST(w.points - med.median_exact AS DOUBLE) AS distance_from_median
  FROM weekly w JOIN med USING (league_id, week_num)
), pairs AS (
  SELECT s.*, o.points AS opponent_points
  FROM sb s JOIN sb o
    ON s.league_id = o.league_id AND s.week_num = o.week_num AND o.team_id = s.opponent_team_id
), outcomes AS (
  SELECT league_id, team_id, team_name, week_num, points, opponent_points, distance_from_median,
    CAST(RANK() OVER (PARTITION BY league_id, week_num ORDER BY distance_from_median ASC NULLS LAST) AS INTEGER) AS week_rank,
    COUNT(*) OVER (PARTITION BY league_id, week_num) AS num_teams,
    CASE WHEN points > opponent_points THEN 1 ELSE 0 END AS wins,
    CASE WHEN points < opponent_points THEN 1 ELSE 0 END AS losses,
    CASE WHEN points = opponent_points THEN 1 ELSE 0 END AS ties,
    CASE WHEN points > median_exact THEN 1 ELSE 0 END AS luck_wins,
    CASE WHEN points < median_exact THEN 1 ELSE 0 END AS luck_losses,
    CASE WHEN points = median_exact THEN 1 ELSE 0 END AS luck_ties
  FROM pairs
), lucky AS (
  SELECT *, num_teams // 2 AS h,
    CAST(CASE WHEN week_rank <= num_teams // 2 AND wins = 1 THEN num_teams // 2 + 1 - week_rank
              WHEN week_rank > num_teams // 2 AND losses = 1 THEN num_teams // 2 - week_rank
              ELSE 0 END AS BIGINT) AS luck_pts
  FROM outcomes
), standings AS (
  SELECT league_id, team_id, team_name,
    CAST(SUM(wins) AS BIGINT) AS wins, CAST(SUM(losses) AS BIGINT) AS losses, CAST(SUM(ties) AS BIGINT) AS ties,
    CAST(SUM(luck_wins) AS BIGINT) AS luck_wins, CAST(SUM(luck_losses) AS BIGINT) AS luck_losses,
    CAST(SUM(luck_ties) AS BIGINT) AS luck_ties, CAST(SUM(luck_pts) AS BIGINT) AS luck_pts
  FROM lucky GROUP BY league_id, team_id, team_name
), ordered AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY league_id ORDER BY wins DESC, team_id ASC) AS INTEGER) AS standing
  FROM standings
), counts AS (
  SELECT f.league_id, m.matchup_period_id AS week_num, COUNT(DISTINCT f.scoring_period_id) AS num_days
  FROM matchup_scoring_period_team f
  JOIN matchup m ON f.league_id = m.league_id AND f.matchup_id = m.matchup_id
  GROUP BY f.league_id, m.matchup_period_id
), cw AS (
  SELECT league_id, MAX(CASE WHEN num_days >= 7 THEN week_num END) AS week_num FROM counts GROUP BY league_id
), pw AS (
  SELECT p.league_id, m.matchup_period_id AS week_num, p.team_id, t.team_name, p.player_id,
         coalesce(pl.first_name, '') || ' ' || coalesce(pl.last_name, '') AS player_name,
         CASE WHEN p.lineup_slot_id IN (13, 14, 15) THEN 'pitcher' ELSE 'hitter' END AS position,
         SUM(p.points) AS point_total
  FROM matchup_scoring_period_player p
  JOIN matchup m ON p.league_id = m.league_id AND p.matchup_id = m.matchup_id
  JOIN cw ON cw.league_id = m.league_id AND cw.week_num = m.matchup_period_id
  JOIN team t ON t.team_id = p.team_id
  JOIN player pl ON pl.player_id = p.player_id
  WHERE p.agg_type = 'daily' AND p.lineup_slot_id IS NOT NULL AND p.lineup_slot_id NOT IN (16, 17)
  GROUP BY 1, 2, 3, 4, 5, 6, 7
), td AS (
  SELECT f.league_id, m.matchup_period_id AS week_num,
    CAST(ROW_NUMBER() OVER (PARTITION BY f.league_id, m.matchup_period_id, f.team_id
                            ORDER BY f.scoring_period_id ASC NULLS LAST, f.points ASC NULLS LAST) AS INTEGER) AS day_of_week,
    f.team_id, t.team_name, f.points AS point_total
  FROM matchup_scoring_period_team f
  JOIN matchup m ON f.league_id = m.league_id AND f.matchup_id = m.matchup_id
  JOIN cw ON cw.league_id = m.league_id AND cw.week_num = m.matchup_period_id
  JOIN team t ON t.team_id = f.team_id
  WHERE f.agg_type = 'daily'
), split AS (
  SELECT league_id, week_num, team_id,
    COALESCE(SUM(point_total), 0) AS total,
    COALESCE(SUM(CASE WHEN position = 'hitter' THEN point_total END), 0) AS offense,
    COALESCE(SUM(CASE WHEN position = 'pitcher' THEN point_total END), 0) AS pitching
  FROM pw GROUP BY league_id, week_num, team_id
  HAVING COUNT(CASE WHEN position = 'hitter' THEN 1 END) > 0 AND COUNT(CASE WHEN position = 'pitcher' THEN 1 END) > 0
), days AS (
  SELECT league_id, week_num, team_id, any_value(team_name) AS team_name,
         list(point_total ORDER BY day_of_week) AS day_points
  FROM td GROUP BY league_id, week_num, team_id
), tops AS (
  SELECT * FROM (
    SELECT league_id, week_num, team_id, position, player_id,
      ROW_NUMBER() OVER (PARTITION BY league_id, team_id, position ORDER BY point_total DESC NULLS LAST, player_id) AS rank
    FROM pw) WHERE rank <= 3
), top_lists AS (
  SELECT league_id, week_num, team_id,
    list(player_id ORDER BY rank) FILTER (WHERE position = 'hitter') AS top_hitters,
    list(player_id ORDER BY rank) FILTER (WHERE position = 'pitcher') AS top_pitchers
  FROM tops GROUP BY league_id, week_num, team_id
), worst AS (
  SELECT league_id, week_num, team_id, player_id AS worst_player_id FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY league_id, team_id ORDER BY point_total ASC NULLS LAST, player_id, position) AS r
    FROM pw) WHERE r = 1
)
SELECT o.league_id, cw.week_num, o.team_id, o.team_name, o.standing,
  CAST(o.wins AS VARCHAR) || '-' || CAST(o.losses AS VARCHAR) || '-' || CAST(o.ties AS VARCHAR) AS actual_record,
  CAST(o.luck_wins AS VARCHAR) || '-' || CAST(o.luck_losses AS VARCHAR) || '-' || CAST(o.luck_ties AS VARCHAR) AS adjusted_record,
  o.luck_pts AS luck_points, s.total, s.offense, s.pitching,
  COALESCE(tl.top_hitters, []) AS top_hitters, COALESCE(tl.top_pitchers, []) AS top_pitchers, w.worst_player_id
FROM ordered o
JOIN cw ON cw.league_id = o.league_id AND cw.week_num IS NOT NULL
LEFT JOIN split s ON s.league_id = o.league_id AND s.week_num = cw.week_num AND s.team_id = o.team_id
  AND EXISTS (SELECT 1 FROM td WHERE td.league_id = s.league_id AND td.week_num = s.week_num AND td.team_id = s.team_id)
LEFT JOIN top_lists tl ON tl.league_id = o.league_id AND tl.week_num = cw.week_num AND tl.team_id = o.team_id
LEFT JOIN worst w ON w.league_id = o.league_id AND w.week_num = cw.week_num AND w.team_id = o.team_id;
