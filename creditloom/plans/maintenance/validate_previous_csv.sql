-- Good and bad lines per delivered file.
SELECT
    file_id,
    count(line_no) - count(problem) AS n_good,
    count(problem) AS n_bad,
    min(line_no) FILTER (WHERE problem IS NOT NULL) AS first_bad_line,
    count(problem) = 0 AS loadable
FROM previous_csv_files
LEFT JOIN (FROM ${delivered_lines} WHERE line_no > 1) USING (file_id)
LEFT JOIN ${quarantined_previous_lines} USING (file_id, line_no)
GROUP BY file_id
