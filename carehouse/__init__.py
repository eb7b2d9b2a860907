"""carehouse: a Spark warehouse for daily emergency-care surveillance feeds.

It cleans and validates delivered feed files, loads them into a five-table star
schema, checks the warehouse's key and value constraints, and reports suspected-case
shares and hospital admission ratios, all as distributed DataFrame jobs.
"""

__version__ = "0.1.0"
