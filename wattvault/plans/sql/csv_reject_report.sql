SELECT line_id, sub_sys, load_day, reason, CASE WHEN reason = 'value' THEN invalid END AS bad_field
FROM checked_lines WHERE reason IS NOT NULL
