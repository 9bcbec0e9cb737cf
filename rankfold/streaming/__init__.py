"""Structured Streaming jobs: continuous ingest, merge, windowed counts, scoring.

Every job reads new files from a landing folder (or glob) with an explicit
schema and keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off. Outputs written by ``foreachBatch`` go to one
folder per micro-batch id and are overwritten when a batch is replayed after a
failure, so no row is lost or written twice.
"""
