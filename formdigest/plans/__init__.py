"""End-to-end report runs and the named jobs over a folder of tables."""
