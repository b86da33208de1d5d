"""Whole jobs built from the operators: each takes a folder of tables and returns DataFrames."""
