"""Readers and writers: the sales tables, CSV feed files and the snapshot store."""
