"""Hit/flop classification: the labelled movie table, its features, and model-based and rule-based scoring."""
