"""DataFrame -> DataFrame operators: audits, joins, windows, statistics and rankings."""
