"""Models that predict earlier or cover more cases than the fixed rules, trained on historical data only."""
