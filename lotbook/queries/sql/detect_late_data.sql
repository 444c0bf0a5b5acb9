-- Each day's load against the steps of all earlier loads.
WITH arrivals AS (
    SELECT entry_day, {'day': step_date, 'priority': priority} AS step, count(*) AS row_count
    FROM activity_rows
    WHERE is_dated
    GROUP BY ALL
), loads AS (
    SELECT entry_day AS load_date, sum(row_count)::BIGINT AS row_count, min(step) AS earliest,
        max(max(step)) OVER (ORDER BY entry_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS posted
    FROM arrivals
    GROUP BY entry_day
)
SELECT load_date, row_count, earliest.day AS first_date, earliest.priority AS first_priority,
    posted.day AS posted_date, posted.priority AS posted_priority,
    coalesce(earliest <= posted, false) AS is_late,
    (SELECT count(DISTINCT step) FROM arrivals WHERE entry_day < load_date AND step >= earliest)
        AS steps_to_replay
FROM loads
