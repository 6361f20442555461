"""Models trained on plays: recommendations, song embeddings, churn and listener segments."""
