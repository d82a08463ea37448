"""Machine learning models trained on trips, venues and questions."""
