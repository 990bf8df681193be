"""Readers and writers: input tables, stored stages, CSV exports, listings and archives."""
