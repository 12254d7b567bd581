"""Readers and writers at the edges of the jobs: tables, text lines, JSON records, documents."""
