"""I/O for the input tables, data lake layers, serving table, listings site and geocoder."""
