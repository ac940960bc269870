"""Dashboard datasets and operational reports on the input data."""
