-- The last count of each item and day against the balance of the days before.
SELECT c.item, count_date, entered_at, qty AS counted, coalesce(balance, 0)::DECIMAL(18, 4) AS book,
    (counted - book)::DECIMAL(18, 4) AS adjustment,
    (adjustment - lag(adjustment, 1, 0) OVER (PARTITION BY c.item ORDER BY count_date))
        ::DECIMAL(18, 4) AS variance
FROM (
    SELECT * FROM unpivot_counts QUALIFY row_no = max(row_no) OVER (PARTITION BY item, count_date)
) AS c
ASOF LEFT JOIN daily_balances AS b ON c.item = b.item AND count_date > step_date
