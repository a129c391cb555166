"""Sources and sinks: table reads, the upload bus, templates, rule files, notifications."""
