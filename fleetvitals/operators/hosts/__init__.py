"""Host metrics parsed from raw command output."""
