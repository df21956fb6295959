"""Operators: typed ingest, diagnostics and counts, the merge and its parts,
surrogate keys and duplicate-key reports. Each takes and returns DataFrames."""
