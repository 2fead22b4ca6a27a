"""matchlake: an esports match-data warehouse on Spark.

Landed JSON documents (matches, player profiles, teams, hero lists and team
match histories) are staged verbatim, parsed once, checked, and turned into a
star schema of match, team and player facts with hero, player and team
dimensions, stored as versioned Parquet.  Analytical queries, integrity
checks, incremental reruns driven by match histories and Structured Streaming
ingestion are built on top, all with DataFrames and Spark SQL.
"""

__version__ = "0.1.0"
