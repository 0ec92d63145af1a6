"""Domain-agnostic operators that take and return DataFrames and can be chained with ``transform``."""
