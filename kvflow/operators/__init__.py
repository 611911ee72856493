"""DataFrame -> DataFrame operators over record frames and log tables."""
