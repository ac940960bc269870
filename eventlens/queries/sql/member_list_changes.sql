WITH stored AS (SELECT symbol, count(*) AS n FROM clean_bars GROUP BY symbol)
SELECT coalesce(o.symbol, n.symbol) AS symbol,
       CASE WHEN o.symbol IS NULL THEN 'added' WHEN n.symbol IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.gics_sector AS old_sector, n.gics_sector AS new_sector, coalesce(stored.n, 0) AS stored_days
FROM index_members o
FULL JOIN load_member_list n ON o.symbol = n.symbol
LEFT JOIN stored ON stored.symbol = coalesce(o.symbol, n.symbol)
WHERE [o.symbol, o.company_name, o.gics_sector, o.gics_sub_industry, o.headquarters]
      IS DISTINCT FROM [n.symbol, n.company_name, n.gics_sector, n.gics_sub_industry, n.headquarters]
