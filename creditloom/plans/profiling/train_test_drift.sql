-- Null shares and the Kolmogorov-Smirnov distance between labelled and new applications.
WITH compared AS (FROM ${application_numbers})
FROM ${compared_drift}
