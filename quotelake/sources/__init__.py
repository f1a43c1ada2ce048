"""Sources and sinks: table readers, quote envelopes, provider rows, staging and file exports."""
