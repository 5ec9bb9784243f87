"""Readers and writers: feeds, lookup lists, saved API pages and table sinks."""
