"""Readers and writers: input tables, edge files, neighborhood files and stored tables."""
