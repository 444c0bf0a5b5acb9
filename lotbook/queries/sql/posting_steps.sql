-- One numbered step per date and activity.
SELECT row_number() OVER (ORDER BY step_date, priority) AS run_id, step_date, activity, priority,
    count(*) AS row_count
FROM activity_rows
WHERE is_dated
GROUP BY step_date, activity, priority
