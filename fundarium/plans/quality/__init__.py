"""The sixteen data-quality rules and their failure reports."""
