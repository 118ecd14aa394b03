"""Reports on the structured service log and on plain-text log messages."""
