"""Readers and writers: input tables, the lake layers, topics and document tables."""
