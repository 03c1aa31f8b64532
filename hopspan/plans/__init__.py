"""Physical execution helpers: staging, partition sizing, skew handling and ranking."""
