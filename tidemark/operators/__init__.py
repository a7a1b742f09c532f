"""DataFrame-to-DataFrame operators, independent of sources and sinks."""
