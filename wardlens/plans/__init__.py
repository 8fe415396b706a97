"""End-to-end pipelines that chain ingestion, loading, analysis and the classifier."""
