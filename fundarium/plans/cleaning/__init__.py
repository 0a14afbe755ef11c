"""Jobs that preview how source files and cells are parsed and cleaned, without loading them."""
