"""Readers and writers: staged tables, raw CSV exports and the keyed table store."""
