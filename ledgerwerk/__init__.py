"""ledgerwerk: a bank-ledger analytics engine on Apache Spark.

It loads delivered ledger feeds into detail tables, builds the daily turnover and
balance marts, rolls them up into the monthly Form 101 trial balance, and exports and
re-imports that report.  Every operator is a DataFrame transformation; only the
modules in ``sources`` and ``plans`` touch storage.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
