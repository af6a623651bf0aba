"""courtside: team and game results on Spark.

Ingests paged JSON feeds and change feeds, validates records and their
references, upserts them into keyed tables, and computes standings, power
rankings and team ratings with the DataFrame and Structured Streaming APIs.
"""

__version__ = "0.1.0"
