"""Reading the source tables and writing the reports."""
