"""DataFrame-in, DataFrame-out operators over listing data."""
