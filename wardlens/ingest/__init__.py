"""Ingest logged responses from a paginated JSON API into timestamped JSON and CSV snapshots."""
