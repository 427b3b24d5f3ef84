"""Readers and writers: typed input tables, raw file deliveries, text exports and stored outputs."""
