"""Data quality jobs that detect invalid keys, invalid values and mismatches between sources."""
