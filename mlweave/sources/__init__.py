"""Readers and writers: landed text lines to typed tables (with a quarantine
of lines that do not parse), feedback tables merged to their current state,
and text export of points."""
