"""Encode categorical and numeric features, and assemble all model inputs into a feature vector."""
