-- Active, bench and injured-list points per team-week from daily player rows.
SELECT p.league_id, m.matchup_period_id AS week_num, p.team_id,
  SUM(CASE WHEN p.lineup_slot_id IS NOT NULL AND p.lineup_slot_id NOT IN (16, 17) THEN p.points END) AS active_points,
  SUM(CASE WHEN p.lineup_slot_id = 16 THEN p.points END) AS bench_points,
  SUM(CASE WHEN p.lineup_slot_id = 17 THEN p.points END) AS injured_points
FROM matchup_scoring_period_player p
JOIN matchup m ON p.league_id = m.league_id AND p.matchup_id = m.matchup_id
WHERE p.agg_type = 'daily'
GROUP BY p.league_id, m.matchup_period_id, p.team_id;
