"""Fleet inventory: databases, containers, components, parameters and schema objects."""
