"""Data quality reports for source and warehouse tables. Violations are reported, not raised."""
