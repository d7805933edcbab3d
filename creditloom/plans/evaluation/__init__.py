"""Jobs that measure how scores, features and arrears relate to default."""
