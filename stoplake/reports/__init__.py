"""Reports over a single DataFrame of cleaned or warehouse stops, optionally filtered."""
