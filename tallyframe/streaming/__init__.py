"""Incremental versions of the loan and deal-sheet jobs on Structured Streaming."""
