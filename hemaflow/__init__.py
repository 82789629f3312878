"""Spark-native reporting library for blood-donation activity and donor retention.

The library turns daily per-facility donation counts, a facility-to-region lookup,
region boundaries and a log of individual donations into report tables: trailing
regional totals and map tables, monthly trends, retention breakdowns, age and
frequency cross-tabs, flow graphs, data-quality checks and profiles.

Every report is a function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst prunes columns, pushes filters and plans the shuffles.
"""

__version__ = "0.1.0"
