"""Generic warehouse operators on DataFrames, independent of the sales schema."""
