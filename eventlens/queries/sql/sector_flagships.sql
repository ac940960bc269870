WITH largest AS (
    SELECT sector, symbol, market_cap
    FROM dim_company ANTI JOIN signed_winners_losers USING (symbol)
    WHERE market_cap IS NOT NULL AND sector IN (SELECT sector FROM dim_sector WHERE impact_label != 'neutral')
    QUALIFY row_number() OVER (PARTITION BY sector ORDER BY market_cap DESC, symbol) = 1
)
SELECT row_number() OVER (ORDER BY sector)::INT AS position, * FROM largest QUALIFY position <= 10
