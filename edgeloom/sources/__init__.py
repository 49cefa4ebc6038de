"""Sources and sinks: graph tables, graph text files and rank distribution files."""
