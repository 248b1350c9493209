"""Wiki analyses implemented as DataFrame transformations."""
