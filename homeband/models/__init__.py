"""The price-band classifier: random forest training, tuning, persistence and scoring."""
