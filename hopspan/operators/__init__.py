"""Graph operators that take DataFrames, or a ``Graph`` built from them, and return DataFrames."""
