-- Weekly rows of the team score table.
SELECT * FROM matchup_scoring_period_team WHERE agg_type = 'weekly';
