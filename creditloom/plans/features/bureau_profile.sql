-- The bureau features, with those of active loans in a map.
SELECT
    COLUMNS(lambda name: NOT regexp_matches(name, '^bureau_(act|bal)_')),
    map(
        list_value(UNPACK(alias(COLUMNS('^bureau_act_.*_(count|min|max|mean|sum)$')))),
        list_value(UNPACK(COLUMNS('^bureau_act_.*_(count|min|max|mean|sum)$')::DOUBLE))
    ) AS active_features,
    bureau_act_is_dpd_ratio,
    bureau_act_is_dpd_over120_ratio,
    COLUMNS('^bureau_bal_')
FROM ${bureau_profile_flat}
