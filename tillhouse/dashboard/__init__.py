"""Dashboard cards computed from the marts. Labels are in Portuguese, the store's language."""
