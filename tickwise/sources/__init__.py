"""Sources and sinks: stored tables, file streams and the work folder's file system."""
