"""DataFrame transforms: parsing, staging, models, merges, checks and incremental selection."""
