-- Title block per league and 'home vs away' heading per current-week game.
WITH counts AS (
  SELECT f.league_id, m.matchup_period_id AS week_num, COUNT(DISTINCT f.scoring_period_id) AS num_days
  FROM matchup_scoring_period_team f
  JOIN matchup m ON f.league_id = m.league_id AND f.matchup_id = m.matchup_id
  GROUP BY f.league_id, m.matchup_period_id
), cw AS (
  SELECT league_id, MAX(CASE WHEN num_days >= 7 THEN week_num END) AS week_num FROM counts GROUP BY league_id
)
SELECT league_id, 'title' AS kind, CAST(NULL AS BIGINT) AS matchup_id,
       '<h1>Week ' || CAST(week_num AS VARCHAR) || ' Summary 🦆⚾</h1>' AS html
FROM cw WHERE week_num IS NOT NULL
UNION ALL
SELECT m.league_id, 'matchup', m.matchup_id,
       '<h2>' || replace(replace(replace(replace(replace(coalesce(CAST(th.team_name AS VARCHAR), ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;') || ' vs ' || replace(replace(replace(replace(replace(coalesce(CAST(ta.team_name AS VARCHAR), ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;') || '</h2>'
FROM matchup m
JOIN cw ON cw.league_id = m.league_id AND cw.week_num = m.matchup_period_id
JOIN team th ON th.team_id = m.home_team_id
JOIN team ta ON ta.team_id = m.away_team_id;
