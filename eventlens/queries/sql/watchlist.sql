WITH studied AS (
    SELECT symbol, side AS tier, [if(side = 'winner', 1, 2), position] AS turn FROM signed_winners_losers
    UNION ALL
    SELECT symbol, 'flagship', [3, position] FROM sector_flagships
), with_controls AS (
    SELECT * FROM studied
    UNION ALL
    SELECT symbol, kind, [4, seq] FROM watch_presets ANTI JOIN studied USING (symbol) WHERE kind = 'control'
), fillers AS (
    SELECT symbol, row_number() OVER (ORDER BY performance_shift DESC, symbol) AS place
    FROM dim_company ANTI JOIN studied USING (symbol)
    WHERE performance_shift IS NOT NULL
), entries AS (
    SELECT * FROM with_controls
    UNION ALL
    SELECT symbol, 'filler', [5, place] FROM fillers WHERE place <= (SELECT 50 - count(*) FROM with_controls)
    UNION ALL
    SELECT symbol, kind, [6, seq] FROM watch_presets WHERE kind = 'default'
)
SELECT row_number() OVER (ORDER BY min(turn))::INT AS position, symbol, arg_min(tier, turn) AS tier
FROM entries
GROUP BY symbol
QUALIFY position <= 50
