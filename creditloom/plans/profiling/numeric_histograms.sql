-- Ten bins for every numeric column of the labelled applications.
WITH series AS (
    SELECT column_name AS label, value FROM ${application_numbers} WHERE target IS NOT NULL AND isfinite(value)
)
SELECT label AS column_name, bin_no, bin_low, bin_high, n_rows
FROM ${series_bins}
WHERE chart = 'histogram'
