"""Incremental refreshes and streaming aggregates over landed tables that keep arriving.

Landed tables are read as file streams (each new Parquet file is new input). Progress lives
in the checkpoint location of each query, so a restart resumes where it stopped; outputs are
written per micro-batch in ways that make a replayed batch change nothing.
"""
