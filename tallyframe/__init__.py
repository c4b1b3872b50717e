"""tallyframe: DataFrame operators and Spark jobs for cleaning, auditing and analysing
business tables at scale.

Three analyses are built from the operators:

* loans  -- overdue instalments of a loan book (cumulative plan against payments),
* sales  -- a sectioned monthly deal sheet, revenue questions and manager bonuses,
* tracks -- profiling and ranking of a chart-song listing.

Every operator takes and returns Spark ``DataFrame`` objects and is expressed with
built-in Spark SQL functions, so Catalyst can prune, push down and plan the work.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
