-- Holds for inputs on which no check stops the run.
WITH reloaded AS (SELECT * FROM reloaded_silver)
SELECT * FROM ({{joined_star silver_daily=reloaded}})
