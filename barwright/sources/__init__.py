"""Readers and writers: stored tables, vendor payloads, landing files, sinks."""
