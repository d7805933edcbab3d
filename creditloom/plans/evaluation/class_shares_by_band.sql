-- Good and bad loans in ten shared bands of every numeric column, and in band 0 where it is missing.
WITH banded AS (
    SELECT
        column_name,
        target,
        value,
        if(value IS NULL, 0, 10 * (rank() OVER ordered - 1) // count(value) OVER whole + 1)::INT AS band,
        count(*) FILTER (WHERE target = 0) OVER whole AS all_good,
        count(*) FILTER (WHERE target = 1) OVER whole AS all_bad
    FROM ${application_numbers}
    WHERE target IS NOT NULL
    WINDOW whole AS (PARTITION BY column_name), ordered AS (PARTITION BY column_name ORDER BY value NULLS LAST)
)
SELECT
    column_name,
    band,
    min(value) AS min_value,
    max(value) AS max_value,
    count(*) FILTER (WHERE target = 0) AS n_good,
    count(*) FILTER (WHERE target = 1) AS n_bad,
    n_good / nullif(max(all_good), 0) AS good_share,
    n_bad / nullif(max(all_bad), 0) AS bad_share,
    avg(target) AS default_rate
FROM banded
GROUP BY column_name, band
