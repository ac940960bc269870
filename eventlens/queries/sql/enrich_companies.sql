SELECT p.symbol, full_name, coalesce(m.sector, 'Unknown') AS sector,
       coalesce(nullif(m.industry, ''), nullif(p.industry, ''), 'Unknown') AS industry,
       market_cap, business_summary, coalesce(i.impact_label, 'unknown') AS impact_label,
       post_cumulative_return_pct, performance_shift, updated_at
FROM company_profiles p
LEFT JOIN sector_map m ON m.symbol = p.symbol
LEFT JOIN stock_figures f ON f.symbol = p.symbol
LEFT JOIN sector_impact i ON i.sector = coalesce(m.sector, 'Unknown')
