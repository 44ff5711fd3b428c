"""Whole-table plans composed from the operators: dimension loads, the transaction load,
marts over the star schema and per-file quality checks."""
