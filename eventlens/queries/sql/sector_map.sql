WITH profiled AS (SELECT symbol, sector, industry, 'profile' AS source FROM company_profiles WHERE sector != '')
SELECT symbol, if(sector = 'Financials', 'Financial Services', sector) AS sector, industry, source
FROM (
    SELECT * FROM profiled
    UNION ALL
    SELECT symbol, gics_sector, gics_sub_industry, 'member_list'
    FROM index_members ANTI JOIN profiled USING (symbol)
    WHERE gics_sector != ''
)
