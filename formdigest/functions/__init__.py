"""Column expressions shared by the report operators (no UDFs)."""
