"""Data protection: backups, redo shipping to standbys, and the recovery area."""
