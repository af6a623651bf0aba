"""DataFrame-to-DataFrame operators: ranking, upsert, quality checks, lookups,
feed analysis, sketches, graph and rating models."""
