"""Sources and sinks: table reads with declared schemas, sidecar decoding, PDF text,
cohort manifests, result CSV files and snapshot tables."""
