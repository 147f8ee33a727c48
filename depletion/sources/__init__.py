"""Readers and writers: the extract and master tables with declared schemas,
the split tables, and the maintained panel fed batch by batch."""
