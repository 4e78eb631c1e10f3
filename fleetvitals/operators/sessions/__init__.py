"""Session activity, resource usage and blocking analysis."""
