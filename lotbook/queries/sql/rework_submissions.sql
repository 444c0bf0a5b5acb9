-- Dated rework rows, each with the first row of its request.
SELECT * REPLACE (read_date(r.rework_date) AS rework_date),
    IF(
        rework_id IS NULL,
        row_no,
        min(row_no) OVER (PARTITION BY rework_id, read_date(r.rework_date))
    ) AS first_row_no
FROM rework_log AS r
WHERE read_date(r.rework_date) > DATE '2024-12-31'
