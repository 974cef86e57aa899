"""Training, evaluating, storing and applying the consumption models."""
