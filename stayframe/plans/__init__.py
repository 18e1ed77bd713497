"""End-to-end jobs. Every public job takes a session and a data folder that
holds the tables as ``<name>.parquet`` and returns a DataFrame."""
