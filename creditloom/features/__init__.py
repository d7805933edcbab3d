"""Credit features: SQL expressions and aggregation specs per source table, exposed as DataFrame transformations."""
