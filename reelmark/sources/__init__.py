"""Sources and sinks: raw tables, CSV input files and the storage layouts that jobs maintain."""
