"""Daily stack snapshots: creation, replication, expiry and coverage reporting."""
