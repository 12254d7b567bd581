"""Structured Streaming jobs: alerts, per-delivery counts, archives, running totals, record
upserts and write bursts. Every job takes a checkpoint folder and survives restarts."""
