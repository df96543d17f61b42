"""Input readers and result writers. Paths may be on any file system that Spark supports."""
