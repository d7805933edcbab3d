"""Jobs that build row-level features, applicant-level features and complete model inputs."""
