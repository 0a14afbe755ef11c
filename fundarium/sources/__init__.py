"""Readers for input files, and storage for output tables and reports."""
