"""Models trained on telemetry. Each is saved with its evaluation metrics and reloaded for scoring."""
