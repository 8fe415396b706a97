"""Data sources and sinks: directories, published tables, the web and databases."""
