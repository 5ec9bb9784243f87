"""DataFrame operators: normalization, staging, marts, checks and analytics."""
