-- Once every loan-month has arrived, the stored table is the batch result.
FROM ${bureau_monthly_status}
