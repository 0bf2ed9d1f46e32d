"""Feature engineering from raw customer columns. All statistics are fitted on training rows only."""
