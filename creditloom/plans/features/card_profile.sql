-- The card features, with those of the last three months in a map.
SELECT
    COLUMNS(lambda name: NOT starts_with(name, 'card_m3')),
    map(
        list_value(UNPACK(alias(COLUMNS('^card_m3')))),
        list_value(UNPACK(COLUMNS('^card_m3')::DOUBLE))
    ) AS m3_features
FROM ${card_profile_flat}
