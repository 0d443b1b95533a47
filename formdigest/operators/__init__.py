"""DataFrame operators of the report pipeline."""
