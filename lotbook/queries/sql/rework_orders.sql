-- Rework requests that can be carried out.
SELECT row_no, rework_id, read_time(entry_time) AS entered_at, rework_date, input_item, output_item,
    style, subcategory, qty
FROM rework_submissions
JOIN item_dimension ON item = output_item
WHERE row_no = first_row_no AND qty >= 1 AND input_item IS NOT NULL
