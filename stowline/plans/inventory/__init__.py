"""Resource inventory ingestion, search, aggregation and lineage."""
