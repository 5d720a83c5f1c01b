"""Data sources and storage: text files, persisted tables and the data lake."""
