"""Reports on appointments and doctors."""
