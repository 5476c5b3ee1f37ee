"""Where jobs write: table versions, backups, archive slices and logs."""
