-- Every player score row labelled with its position.
SELECT *, CASE WHEN lineup_slot_id IN (13, 14, 15) THEN 'pitcher'
               WHEN lineup_slot_id IS NOT NULL THEN 'hitter' END AS position
FROM matchup_scoring_period_player;
