-- Density bars of the incomes below one million.
WITH series AS (SELECT 0 AS label, value FROM ${main_values} WHERE column_name = 'amt_income_total' AND value < 1000000)
SELECT bin_no, bin_low, bin_high, n_rows, density
FROM ${series_bins}
WHERE chart = 'bars'
