-- Each item's latest hand count.
SELECT item, count_date, row_no, qty, count(*) OVER (PARTITION BY item) AS times_counted
FROM unpivot_counts
QUALIFY row_number() OVER (PARTITION BY item ORDER BY count_date DESC, row_no DESC) = 1
