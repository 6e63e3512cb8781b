"""DataFrame-to-DataFrame operators: gates, merges, staging, windows, joins and checks."""
