"""Sources and sinks: keyed JSON logs, decoded event tables, publishing and tracing."""
