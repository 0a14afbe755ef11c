"""Load pipeline: clean and validate source rows, append the valid ones and audit every outcome."""
