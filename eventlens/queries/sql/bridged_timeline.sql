SELECT period AS series, date, market_avg_return, false AS is_bridge FROM market_timeline
UNION ALL
SELECT 'post', date, market_avg_return, true
FROM market_timeline
WHERE date = (SELECT max(date) FROM market_timeline WHERE period = 'pre')
  AND EXISTS (SELECT 1 FROM market_timeline WHERE period = 'post')
