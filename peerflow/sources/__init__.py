"""Sources and sinks: delimited text import and export of the ten tables."""
