"""Table readers and writers. All locations are Hadoop paths, so any shared storage is supported."""
