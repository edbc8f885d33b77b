"""Data sources and sinks: the provider, topics, tables, lookups and report stores."""
