-- Player score rows in scoring slots.
SELECT * FROM matchup_scoring_period_player WHERE lineup_slot_id IS NOT NULL AND lineup_slot_id NOT IN (16, 17);
