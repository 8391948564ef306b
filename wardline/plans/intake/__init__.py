"""Convert submissions to the standard encounter layout and audit them during intake."""
