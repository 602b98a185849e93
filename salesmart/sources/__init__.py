"""Readers and writers: dataset tables, landing CSV files and warehouse sinks."""
