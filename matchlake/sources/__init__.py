"""Reading landed documents."""
