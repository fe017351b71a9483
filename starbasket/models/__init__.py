"""Models trained on the reviews. Each model is persisted and then reloaded for prediction."""
