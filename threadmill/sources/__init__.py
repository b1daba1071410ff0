"""Sources and sinks: topics, tables, high-water marks, quarantines and dump files."""
