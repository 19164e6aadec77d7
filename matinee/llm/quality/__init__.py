"""Document quality filtering with per-source adaptive rules and a trained classifier."""
