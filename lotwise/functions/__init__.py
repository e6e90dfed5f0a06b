"""Column-level building blocks: parsing, text matching, binning, statistics, ranking."""
