"""Storage I/O for topics, archives and tables."""
