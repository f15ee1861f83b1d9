"""Machine learning models: two classifiers with grid search, PCA and K-means."""
