"""Generic DataFrame operators with no funnel-specific logic. All preserve parallelism under key skew."""
