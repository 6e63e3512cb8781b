"""Composed jobs: raw tables, marts, suites, the daily refresh and the named queries."""
