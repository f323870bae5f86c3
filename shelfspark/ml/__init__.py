"""Feature engineering, preprocessing, training, evaluation and scoring with MLlib."""
