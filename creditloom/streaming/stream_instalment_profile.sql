-- Once every payment has arrived, the stored table is the batch profile.
FROM ${instalment_profile}
