"""Operators that Spark lacks, or whose naive implementation would run in a single task per key."""
