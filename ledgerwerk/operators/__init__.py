"""Operators: DataFrame-to-DataFrame transformations over the ledger tables."""
