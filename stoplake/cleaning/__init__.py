"""Rules for converting the string columns of raw exports and cleaned deliveries into typed stop records."""
