"""Query plan helpers: lineage truncation, size estimation and explain output."""
