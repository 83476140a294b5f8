"""Input readers, message and log parsers, and table writers for fleet data."""
