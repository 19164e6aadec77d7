"""Machine learning models for movie embeddings and click prediction."""
