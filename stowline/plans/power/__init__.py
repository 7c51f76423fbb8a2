"""Action planning and power state tracking for stack stop and start requests."""
