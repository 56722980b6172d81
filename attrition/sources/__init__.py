"""Input tables, lake folders and warehouse sinks."""
