"""Readers and writers: input tables, catalog CSV, published snapshots, key-value rendering."""
