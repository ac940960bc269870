SELECT * FROM accepted_ticks WHERE ts > TIMESTAMP '2026-04-22'
