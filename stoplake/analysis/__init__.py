"""Analytics on warehouse data: traffic stop locations, timing and charges."""
