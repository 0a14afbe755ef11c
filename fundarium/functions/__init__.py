"""Column expressions for parsing raw cells and for rounding or formatting measures."""
