"""Generic, domain-independent operators that take and return DataFrames."""
