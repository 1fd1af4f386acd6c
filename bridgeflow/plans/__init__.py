"""Whole jobs and table-level runs built from the operators."""
