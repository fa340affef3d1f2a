"""Readers and writers: landed tables, the click topic, the returns feed and the sinks."""
