-- Every item cell of the sales sheet, as typed.
-- The entry time is unpivoted too, so that a sheet without item columns has something to unpivot.
SELECT row_no, item, cell
FROM sales_sheet UNPIVOT INCLUDE NULLS (cell FOR item IN (COLUMNS(* EXCLUDE (
    row_no, email_address, sales_date, event_id, event_name, city, total_sales,
    tabling_costs, event_notes, other_cells
))))
WHERE item != 'entry_time'
UNION ALL
SELECT row_no, unnest(other_cells, recursive := true) FROM sales_sheet
