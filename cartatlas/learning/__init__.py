"""Models trained on the purchase history."""
