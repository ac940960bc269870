SELECT row_number() OVER (ORDER BY sector) AS sector_sk, * FROM sector_summary
