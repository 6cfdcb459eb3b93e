"""Data sources and sinks. All paths accept any Hadoop file system URI."""
