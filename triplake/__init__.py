"""triplake: trip-telemetry lakehouse jobs on Apache Spark.

Raw JSON request bodies pass a data-contract gate into Bronze (accepted events)
or a dead-letter store (rejects).  The Bronze-to-Silver load parses times, sets
aside corrupt rows, quarantines time-inconsistent updates, computes each
update's delay, keeps the latest valid update per trip and merges it into the
current-state Silver table.  Punctuality metrics are DataFrame functions over
Silver.  Every step is a DataFrame -> DataFrame function; I/O lives in
``triplake.sources`` and the composite jobs in ``triplake.plans`` and
``triplake.streaming``.
"""

__version__ = "0.1.0"
