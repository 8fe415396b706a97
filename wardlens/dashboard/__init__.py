"""The per-hospital export and the tables that back the risk dashboard."""
