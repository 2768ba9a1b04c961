-- Each usable player-day once, as its latest version has it.
WITH usable AS (
  SELECT p.*, m.matchup_period_id AS week_num
  FROM matchup_scoring_period_player p
  JOIN (SELECT DISTINCT league_id, matchup_id, matchup_period_id FROM matchup) m USING (league_id, matchup_id)
  WHERE p.agg_type = 'daily' AND p.scoring_period_id IS NOT NULL
    AND p.team_id IN (SELECT team_id FROM team) AND p.player_id IN (SELECT player_id FROM player)
)
SELECT league_id, week_num, matchup_id, team_id, player_id, scoring_period_id, lineup_slot_id, points, loaded_at
FROM usable
QUALIFY ROW_NUMBER() OVER (
  PARTITION BY league_id, matchup_id, team_id, player_id, scoring_period_id
  ORDER BY loaded_at DESC, points DESC NULLS LAST, lineup_slot_id ASC NULLS LAST) = 1;
