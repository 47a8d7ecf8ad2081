"""End-to-end jobs: each reads a folder of corpus tables and returns one result DataFrame."""
