"""Readers and writers: stored tables, positional layouts, header files, exports and reports."""
