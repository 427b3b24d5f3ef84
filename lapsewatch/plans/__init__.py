"""End-to-end batch jobs that read from a directory, apply operators and write their outputs."""
