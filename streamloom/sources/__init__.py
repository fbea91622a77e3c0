"""Sources: stored tables, topic logs, landing folders and followed log files."""
