"""Financial statement, sector and price analytics across all companies."""
