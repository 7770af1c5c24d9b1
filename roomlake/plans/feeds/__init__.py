"""Parse landed API responses from both platforms and the map service into typed rows."""
