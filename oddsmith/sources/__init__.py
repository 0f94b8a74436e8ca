"""Sources and sinks: landed tables, nested JSON, CSV feeds, zip archives, report sinks."""
