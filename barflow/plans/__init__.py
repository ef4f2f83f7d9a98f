"""End-to-end jobs composed from the operators: backtests, signals, training, monitoring."""
