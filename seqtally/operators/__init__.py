"""DataFrame operators of the report, grouped by the data they work on."""
