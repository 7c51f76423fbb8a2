"""Backup run log analysis: notifications, failures and message templates."""
