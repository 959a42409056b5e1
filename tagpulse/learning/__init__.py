"""Models trained on posts: forecasts, sentiment, recommendations, activity patterns, tag embeddings and topics."""
