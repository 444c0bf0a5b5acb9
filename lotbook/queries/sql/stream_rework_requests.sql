-- Each rework request once, with its repeats counted and compared.
SELECT f.row_no, f.rework_id, f.rework_date, f.input_item, f.output_item, f.qty,
    count(*) AS submissions,
    bool_or(
        r.input_item IS DISTINCT FROM f.input_item
        OR r.output_item IS DISTINCT FROM f.output_item
        OR r.qty IS DISTINCT FROM f.qty
    ) AS conflicting
FROM rework_submissions AS f
JOIN rework_submissions AS r ON r.first_row_no = f.row_no
GROUP BY ALL
