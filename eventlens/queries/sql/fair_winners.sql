WITH named AS (SELECT *, coalesce(nullif(full_name, ''), symbol) AS name FROM dim_company WHERE pre_days >= 100)
SELECT row_number() OVER (ORDER BY performance_shift DESC NULLS LAST, symbol)::INT AS position, symbol,
       if(length(name) > 25, regexp_replace(name[1:25], '[\t-\r\x85\pZ]+$', '') || '…', name) AS display_name,
       performance_shift, pre_days
FROM named
QUALIFY position <= 3
