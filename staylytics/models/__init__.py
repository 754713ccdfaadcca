"""Statistical models. Per-property parameters stay in DataFrames, so they scale to any number of properties."""
