"""Publishing the daily panel: JSON records, CSV export and refreshed snapshots."""
