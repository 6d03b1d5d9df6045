"""Bill-level statements, controls and estimates."""
