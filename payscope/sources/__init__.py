"""Readers for the wage tables, raw CSV extract lines and training files."""
