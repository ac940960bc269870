SELECT DISTINCT seq, run_id, job, task, attempt, ended_at, job || '.' || task AS stage,
       '🚨 Pipeline Critical Error' AS title,
       '**Stage:** ' || job || '.' || task || E'\n\n' || left(
           '**DAG:** ' || job || E'\n**Task:** ' || task || E'\n**Attempt:** ' || attempt || E'\n**Error:** ```'
           || left(coalesce(error_text, 'None'), 500) || E'```\n**Log:** ' || coalesce(log_link, 'None'),
           1500) AS description,
       10033947 AS color
FROM task_attempts
WHERE outcome = 'failed' AND attempt > retries
