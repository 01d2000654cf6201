"""Sources and sinks: landed delimited lines, JSON feed pages, written datasets."""
