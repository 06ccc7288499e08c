"""Readers and writers: the declared input tables, delimited files, workbooks, CSV output and stored tables."""
