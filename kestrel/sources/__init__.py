"""Sources and sinks: table loading, delivered text files, factor and model stores."""
