"""Table operators that Spark has no single call for, composed from joins,
aggregates and windows."""
