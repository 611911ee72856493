"""Sources and sinks: landed tables, topic transports and file folders."""
