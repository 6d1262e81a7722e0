"""Plans: jobs that run operators against stored tables and record the load log."""
