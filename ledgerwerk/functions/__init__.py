"""Column-level building blocks: date parsing, periods, validity predicates, money."""
